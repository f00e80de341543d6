-- The daily industry overview on the business date without its audit times:
-- index trend, accumulation and cash flow, latest all-market ratios and rank
-- scores among peers of the same level.
WITH s AS (
    SELECT DISTINCT icbcode, tradingdate, closeindex
    FROM industry_indexes WHERE comgroupcode = 'HOHAUP'
), n AS (
    SELECT s.*, i.icbname, i.icblevel FROM s JOIN icb_industries i ON s.icbcode = i.icbcode
), ema AS (
    SELECT icbcode, icbname, icblevel, tradingdate, closeindex,
       (2::DOUBLE / 6) * closeindex + (1 - 2::DOUBLE / 6) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS ema_5,
       (2::DOUBLE / 13) * closeindex + (1 - 2::DOUBLE / 13) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS ema_12,
       (2::DOUBLE / 16) * closeindex + (1 - 2::DOUBLE / 16) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS ema_15,
       (2::DOUBLE / 21) * closeindex + (1 - 2::DOUBLE / 21) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS ema_20,
       (2::DOUBLE / 27) * closeindex + (1 - 2::DOUBLE / 27) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS ema_26,
       (2::DOUBLE / 51) * closeindex + (1 - 2::DOUBLE / 51) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS ema_50,
       (2::DOUBLE / 201) * closeindex + (1 - 2::DOUBLE / 201) * avg(closeindex) OVER (PARTITION BY icbcode ORDER BY tradingdate ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS ema_200
    FROM n
), h AS (
    SELECT *, row_number() OVER (PARTITION BY icbcode ORDER BY tradingdate DESC) AS rn
    FROM s WHERE tradingdate <= DATE '2024-12-20'
), st AS (
    SELECT icbcode, avg(CASE WHEN rn <= 10 THEN closeindex END) AS average_index_10d,
           stddev_samp(CASE WHEN rn <= 10 THEN closeindex END) AS stddev_close_index,
           count(CASE WHEN rn <= 400 THEN 1 END) AS barindex
    FROM h GROUP BY icbcode
), sig AS (
    SELECT ema.icbcode, icbname, closeindex, average_index_10d, stddev_close_index, barindex,
           CASE WHEN ema_200 IS NOT NULL AND ema_200 <> 0
                THEN (ema_5 + ema_15 - ema_20 - ema_50) / ema_200 END AS uptrend,
           CASE WHEN stddev_close_index IS NOT NULL AND stddev_close_index <> 0
                THEN ema_20 / stddev_close_index END AS accumulate_point,
           CASE WHEN barindex > 200
                THEN (ema_15 - ema_50) / nullif(ema_200, 0) + (ema_5 - ema_20) / nullif(ema_200, 0)
                ELSE -2 END AS cash_flow,
           icblevel
    FROM ema JOIN st ON ema.icbcode = st.icbcode
    WHERE ema.tradingdate = DATE '2024-12-20'
),
lr AS (
    SELECT icbcode, rsd11 AS marcap, rsd21 AS pe, rsd25 AS pb, rsd36 AS dividend_yield,
           rsd30 AS ev_ebitda
    FROM (SELECT *, row_number() OVER (PARTITION BY icbcode ORDER BY tradingdate DESC) AS k
          FROM industry_ratios WHERE comgroupcode = 'HOHAUP' AND tradingdate <= DATE '2024-12-20')
    WHERE k = 1
), tot AS (
    SELECT count(*) FILTER (WHERE icblevel = 2) AS total FROM icb_industries
), r AS (
    SELECT sig.icbcode, sig.icbname, sig.icblevel, sig.average_index_10d, sig.uptrend,
           sig.accumulate_point, sig.cash_flow,
           lr.marcap, lr.pe, lr.pb, lr.dividend_yield, lr.ev_ebitda,
           rank() OVER (PARTITION BY sig.icblevel ORDER BY average_index_10d ASC NULLS FIRST) AS r_i,
           rank() OVER (PARTITION BY sig.icblevel ORDER BY lr.marcap ASC NULLS FIRST) AS r_cap,
           rank() OVER (PARTITION BY sig.icblevel ORDER BY uptrend ASC NULLS FIRST) AS r_up,
           rank() OVER (PARTITION BY sig.icblevel ORDER BY accumulate_point ASC NULLS FIRST) AS r_acc,
           rank() OVER (PARTITION BY sig.icblevel ORDER BY cash_flow ASC NULLS FIRST) AS r_cf
    FROM sig LEFT JOIN lr ON sig.icbcode = lr.icbcode
)
SELECT icbcode, icbname, CAST(NULL AS DECIMAL(38, 18)) AS open_index,
       CAST(NULL AS DECIMAL(38, 18)) AS close_index, average_index_10d,
       DATE '2024-12-20' AS tradingdate, uptrend,
       CASE WHEN icblevel = 2 THEN 10::DOUBLE * r_i / total END AS liquidity,
       marcap,
       CASE WHEN icblevel = 2 THEN (10::DOUBLE * r_acc / total + 10::DOUBLE * r_up / total) / 2 END
           AS buy_point,
       CASE WHEN icblevel = 2 THEN 10::DOUBLE * r_cap / total END AS marcap_rank,
       accumulate_point,
       CASE WHEN icblevel = 2 THEN 10::DOUBLE * r_up / total END AS uptrend_rank,
       CAST(cash_flow AS DOUBLE) AS cash_flow,
       CASE WHEN icblevel = 2 THEN 10::DOUBLE * r_cf / total END AS cash_flow_rank,
       pe, pb, dividend_yield, ev_ebitda, icblevel
FROM r, tot
