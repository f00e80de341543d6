-- Growth of each level-2 industry's totals against the same quarter of the companies'
-- prior available year, over companies that have the item in both.
WITH j AS (
    SELECT DISTINCT inc.ticker, inc.yearreport, inc.lengthreport,
           split_part(i.icbcodepath, '/', 2) AS icbcode, split_part(i.icbnamepath, '/', 2) AS icbname,
           CASE split_part(i.icbcodepath, '/', 2) WHEN '8300' THEN isb38 WHEN '8500' THEN isi64
                ELSE isa3 END AS netsale, isa20 AS net_profit, bsa78 AS equity
    FROM income_statements inc
    JOIN balance_sheets bal ON inc.ticker = bal.ticker AND inc.yearreport = bal.yearreport
                           AND inc.lengthreport = bal.lengthreport AND bal.status = 1
    JOIN organizations o ON inc.ticker = o.ticker
    JOIN icb_industries i ON o.icbcode = i.icbcode
    WHERE inc.status = 1 AND inc.lengthreport BETWEEN 1 AND 4
), p AS (
    SELECT now.*, old.netsale AS pn, old.net_profit AS pp, old.equity AS pe
    FROM j AS now LEFT JOIN j AS old ON now.ticker = old.ticker AND now.lengthreport = old.lengthreport
        AND old.yearreport = (SELECT max(x.yearreport) FROM j x WHERE x.ticker = now.ticker
                              AND x.lengthreport = now.lengthreport AND x.yearreport < now.yearreport)
)
SELECT icbcode, icbname, yearreport, lengthreport, count(DISTINCT ticker) AS companies,
       sum(netsale) FILTER (pn IS NOT NULL) / nullif(sum(pn) FILTER (netsale IS NOT NULL), 0) - 1 AS icb_netsale,
       sum(net_profit) FILTER (pp IS NOT NULL) / nullif(sum(pp) FILTER (net_profit IS NOT NULL), 0) - 1 AS icb_net_profit,
       sum(equity) FILTER (pe IS NOT NULL) / nullif(sum(pe) FILTER (equity IS NOT NULL), 0) - 1 AS icb_equity
FROM p GROUP BY ALL
