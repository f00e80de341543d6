-- Fifty-row Chaikin money flow per ticker over all exchange feeds.
WITH q AS (
    SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange, highestpriceadjusted AS high,
           lowestpriceadjusted AS low, closepriceadjusted AS close, totalmatchvolume AS volume
    FROM hose_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'HNX', highestpriceadjusted, lowestpriceadjusted,
           closepriceadjusted, totalmatchvolume
    FROM hnx_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'UPCOM', highestprice, lowestprice, closeprice,
           totalmatchvolume
    FROM upcom_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
), qr AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC, exchange) AS rn
    FROM q
), cmf AS (
    SELECT ticker,
           CAST(sum(CASE WHEN rn <= 50 THEN volume END) AS BIGINT) AS total_volume,
           sum(CASE WHEN rn <= 50 AND high > low AND volume > 0
                    THEN coalesce(((close - low) - (high - close)) / (high - low) * volume, 0)
                    ELSE 0 END) AS flow_sum,
           count(CASE WHEN rn <= 400 THEN 1 END) AS bars
    FROM qr GROUP BY ticker
)
SELECT ticker, total_volume,
       CASE WHEN total_volume > 0 THEN flow_sum / total_volume ELSE 0 END AS money_flow, bars
FROM cmf
