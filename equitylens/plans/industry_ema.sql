-- Seven smoothed index columns per industry and day: the close blended with
-- the mean of the N closes just before it.
WITH s AS (
    SELECT DISTINCT icbcode, tradingdate, closeindex
    FROM industry_indexes WHERE comgroupcode = 'HOHAUP'
), n AS (
    SELECT s.*, i.icbname FROM s JOIN icb_industries i ON s.icbcode = i.icbcode
)
SELECT icbcode, icbname, tradingdate, closeindex,
       (2::DOUBLE / 6) * closeindex + (1 - 2::DOUBLE / 6) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS ema_5,
       (2::DOUBLE / 13) * closeindex + (1 - 2::DOUBLE / 13) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS ema_12,
       (2::DOUBLE / 16) * closeindex + (1 - 2::DOUBLE / 16) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS ema_15,
       (2::DOUBLE / 21) * closeindex + (1 - 2::DOUBLE / 21) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS ema_20,
       (2::DOUBLE / 27) * closeindex + (1 - 2::DOUBLE / 27) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS ema_26,
       (2::DOUBLE / 51) * closeindex + (1 - 2::DOUBLE / 51) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS ema_50,
       (2::DOUBLE / 201) * closeindex + (1 - 2::DOUBLE / 201) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS ema_200
FROM n
