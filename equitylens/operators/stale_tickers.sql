-- Tickers with history but no bar on the business date.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
h AS (SELECT * FROM bars WHERE tradingdate <= DATE '2024-12-20'),
l AS (SELECT ticker, max(tradingdate) AS last_date FROM h GROUP BY ticker),
s AS (SELECT DISTINCT tradingdate FROM h)
SELECT ticker, last_date, CAST(date_diff('day', last_date, DATE '2024-12-20') AS INTEGER) AS days_stale,
       (SELECT count(*) FROM s WHERE s.tradingdate > l.last_date) AS missed_sessions
FROM l WHERE last_date < DATE '2024-12-20'
