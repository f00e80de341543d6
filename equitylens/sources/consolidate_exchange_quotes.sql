-- Active quotes of the three feeds through the business date, tagged.
SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange, openpriceadjusted AS open,
       highestpriceadjusted AS high, lowestpriceadjusted AS low, closepriceadjusted AS close,
       totalmatchvolume AS volume
FROM hose_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
UNION ALL
SELECT DISTINCT ticker, tradingdate, 'HNX', openpriceadjusted, highestpriceadjusted,
       lowestpriceadjusted, closepriceadjusted, totalmatchvolume
FROM hnx_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
UNION ALL
SELECT DISTINCT ticker, tradingdate, 'UPCOM', openprice, highestprice, lowestprice,
       closeprice, totalmatchvolume
FROM upcom_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
