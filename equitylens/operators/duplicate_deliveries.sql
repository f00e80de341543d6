-- Ticker-days delivered more than once with different content.
WITH d AS (SELECT DISTINCT * FROM stock_prices),
r AS (
    SELECT *, count(*) OVER k AS deliveries,
           row_number() OVER (PARTITION BY ticker, tradingdate ORDER BY updated_at) AS first_k,
           row_number() OVER (PARTITION BY ticker, tradingdate ORDER BY updated_at DESC) AS last_k
    FROM d WINDOW k AS (PARTITION BY ticker, tradingdate)
), f AS (SELECT * FROM r WHERE first_k = 1 AND deliveries >= 2),
l AS (SELECT * FROM r WHERE last_k = 1 AND deliveries >= 2)
SELECT f.ticker, f.tradingdate, f.deliveries, timezone('UTC', f.updated_at) AS first_update,
       timezone('UTC', l.updated_at) AS last_update, f.closeprice AS first_close,
       l.closeprice AS last_close, f.closeprice IS DISTINCT FROM l.closeprice AS changed
FROM f JOIN l ON f.ticker = l.ticker AND f.tradingdate = l.tradingdate
