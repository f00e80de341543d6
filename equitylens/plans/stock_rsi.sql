-- Fourteen-bar RSI per bar with simple means of gains and losses.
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
    SELECT *, avg(gain) OVER w AS ag, avg(loss) OVER w AS al
    FROM g
    WINDOW w AS (PARTITION BY ticker ORDER BY tradingdate ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, tradingdate, close AS closeprice, 100 - 100 / (1 + ag / nullif(al, 0)) AS rsi
FROM a
