-- Counts of each kind of defect in the raw price deliveries.
WITH d AS (SELECT DISTINCT * FROM stock_prices),
latest AS (
    SELECT ticker, tradingdate, max(updated_at) AS last FROM d GROUP BY ticker, tradingdate
), c AS (
    SELECT 'rows' AS "check", (SELECT count(*) FROM stock_prices) AS row_count
    UNION ALL SELECT 'repeated', (SELECT count(*) FROM stock_prices) - (SELECT count(*) FROM d)
    UNION ALL SELECT 'superseded', (SELECT count(*) FROM d JOIN latest
        ON d.ticker = latest.ticker AND d.tradingdate = latest.tradingdate
        WHERE d.updated_at < latest.last)
    UNION ALL SELECT 'null_close', (SELECT count(*) FROM d WHERE closeprice IS NULL)
    UNION ALL SELECT 'nonpositive_close', (SELECT count(*) FROM d WHERE closeprice <= 0)
    UNION ALL SELECT 'negative_volume', (SELECT count(*) FROM d WHERE volume < 0)
    UNION ALL SELECT 'high_below_low', (SELECT count(*) FROM d WHERE highestprice < lowestprice)
    UNION ALL SELECT 'untidy_ticker', (SELECT count(*) FROM d WHERE ticker <> upper(trim(ticker)))
    UNION ALL SELECT 'late', (SELECT count(*) FROM d
        WHERE updated_at >= to_timestamp(epoch(CAST(tradingdate + INTERVAL 2 DAY AS DATE))))
)
SELECT "check", CAST(row_count AS BIGINT) AS row_count FROM c
