-- Tickers quoted on more than one exchange feed, per feed.
WITH q AS (
    SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange FROM hose_quotes
    UNION SELECT DISTINCT ticker, tradingdate, 'HNX' FROM hnx_quotes
    UNION SELECT DISTINCT ticker, tradingdate, 'UPCOM' FROM upcom_quotes
), multi AS (
    SELECT ticker FROM q GROUP BY ticker HAVING count(DISTINCT exchange) >= 2
)
SELECT q.ticker, q.exchange, min(q.tradingdate) AS first_date, max(q.tradingdate) AS last_date,
       count(DISTINCT q.tradingdate) AS quote_days,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM q o WHERE o.ticker = q.ticker
                                        AND o.tradingdate = q.tradingdate
                                        AND o.exchange <> q.exchange)
                           THEN q.tradingdate END) AS overlap_days
FROM q JOIN multi ON q.ticker = multi.ticker
GROUP BY q.ticker, q.exchange
