-- Mean P/B for financial companies, mean P/E otherwise, over 240 rows.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
    FROM (SELECT DISTINCT * FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
), m AS (
    SELECT ticker, avg(rtd21) AS pe, avg(rtd25) AS pb FROM r WHERE rn <= 240 GROUP BY ticker
)
SELECT m.ticker, o.comtypecode,
       CASE WHEN o.comtypecode IN ('CK', 'BH', 'NH') THEN NULL ELSE m.pe END AS average_pe_12m,
       CASE WHEN o.comtypecode IN ('CK', 'BH', 'NH') THEN m.pb END AS average_pb_12m
FROM m LEFT JOIN organizations o ON m.ticker = o.ticker
