-- Clean bars against active quotes: days that one side lacks, and days that differ.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate ORDER BY updated_at DESC) AS k
    FROM stock_prices
), b AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, closeprice, volume FROM latest
    WHERE k = 1 AND closeprice > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(highestprice < lowestprice, false)
), q AS (
    SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange, closepriceadjusted AS c, totalmatchvolume AS v
    FROM hose_quotes WHERE status = 1
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'HNX', closepriceadjusted, totalmatchvolume FROM hnx_quotes WHERE status = 1
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'UPCOM', closeprice, totalmatchvolume FROM upcom_quotes WHERE status = 1
), every_day AS (
    SELECT b.ticker, b.tradingdate, NULL AS exchange, 'no_quote' AS issue, closeprice, NULL AS c, volume, NULL AS v
    FROM b WHERE NOT EXISTS (FROM q WHERE q.ticker = b.ticker AND q.tradingdate = b.tradingdate)
    UNION ALL
    SELECT ticker, tradingdate, exchange, 'no_bar', NULL, c, NULL, v
    FROM q WHERE NOT EXISTS (FROM b WHERE q.ticker = b.ticker AND q.tradingdate = b.tradingdate)
    UNION ALL
    SELECT ticker, tradingdate, exchange,
           CASE WHEN exchange <> 'UPCOM' AND (c IS NULL OR abs(c - closeprice) > 0.005) THEN 'close'
                WHEN volume IS DISTINCT FROM v THEN 'volume' END, closeprice, c, volume, v
    FROM b JOIN q USING (ticker, tradingdate)
)
SELECT ticker, tradingdate, exchange, issue, closeprice AS bar_close, c AS quote_close,
       volume AS bar_volume, v AS quote_volume
FROM every_day WHERE issue IS NOT NULL
