-- Trailing price statistics as of every bar.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
w AS (
    SELECT ticker, tradingdate, close,
           avg(close) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS average_price_10d,
           avg(close) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS average_price_20d,
           avg(close) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS average_price_50d,
           stddev_samp(close) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS stddev_close_10d,
           CAST(sum(volume) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_volume_20d,
           avg(volume) OVER (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS average_volume_20d,
           least(row_number() OVER (PARTITION BY ticker ORDER BY tradingdate), 400) AS barindex,
           lag(close, 5) OVER (PARTITION BY ticker ORDER BY tradingdate) AS close5
    FROM bars
)
SELECT ticker, tradingdate, average_price_10d, average_price_20d, average_price_50d,
       stddev_close_10d, total_volume_20d, average_volume_20d, CAST(barindex AS BIGINT) AS barindex,
       CASE WHEN close IS NOT NULL AND close5 IS NOT NULL
            THEN 100 * (close / nullif(close5, 0) - 1) ELSE 0 END AS stock_perfomance_5d
FROM w
