-- Each ticker's RSI on its newest bar at or before the business date.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
d AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY tradingdate) AS ch FROM bars
), g AS (
    SELECT *, CASE WHEN ch > 0 THEN ch ELSE 0 END AS gain,
              CASE WHEN ch < 0 THEN -ch ELSE 0 END AS loss
    FROM d
), a AS (
    SELECT *, 100 - 100 / (1 + avg(gain) OVER w / nullif(avg(loss) OVER w, 0)) AS rsi
    FROM g
    WINDOW w AS (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, tradingdate, rsi
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
      FROM a WHERE tradingdate <= DATE '2024-12-20')
WHERE k = 1
