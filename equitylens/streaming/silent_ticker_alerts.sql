-- Spans of more than 14 days without a delivery, ended or still lasting.
WITH d AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, tradingdate FROM stock_prices),
s AS (
    SELECT ticker, tradingdate AS last_date,
           lead(tradingdate) OVER (PARTITION BY ticker ORDER BY tradingdate) AS resumed_on,
           (SELECT max(tradingdate) FROM d) AS newest
    FROM d
)
SELECT ticker, last_date, resumed_on, CAST(coalesce(resumed_on, newest) - last_date AS INT) AS days_silent
FROM s WHERE coalesce(resumed_on, newest) - last_date > 14
