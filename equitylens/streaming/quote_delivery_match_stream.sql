-- Each active quote with the prices delivered for its day within two days, or with none.
WITH q AS (
    SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange, closepriceadjusted AS quote_close FROM hose_quotes WHERE status = 1
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'HNX', closepriceadjusted FROM hnx_quotes WHERE status = 1
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'UPCOM', closeprice FROM upcom_quotes WHERE status = 1
), p AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, timezone('UTC', updated_at) AS updated_at,
           any_value(closeprice) AS delivered_close
    FROM stock_prices
    WHERE timezone('UTC', updated_at) >= tradingdate AND timezone('UTC', updated_at) < tradingdate + INTERVAL 2 DAY
    GROUP BY ALL
)
SELECT q.ticker, q.tradingdate, exchange, updated_at, quote_close, delivered_close
FROM q LEFT JOIN p ON q.ticker = p.ticker AND q.tradingdate = p.tradingdate
