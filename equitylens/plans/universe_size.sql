-- Denominators of the rank scores on the business date.
SELECT DATE '2024-12-20' AS tradingdate,
       (SELECT count(DISTINCT ticker) FROM stock_prices WHERE tradingdate <= DATE '2024-12-20') AS priced_tickers,
       (SELECT count(DISTINCT ticker) FROM (
            SELECT ticker FROM hose_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
            UNION ALL SELECT ticker FROM hnx_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
            UNION ALL SELECT ticker FROM upcom_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'))
           AS quoted_tickers,
       (SELECT count(*) FROM icb_industries WHERE icblevel = 2) AS level2_industries
