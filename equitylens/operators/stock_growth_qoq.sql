-- Quarter-on-quarter growth of five sector-aware items per active quarter.
WITH inc AS (
    SELECT DISTINCT * FROM income_statements WHERE status = 1 AND lengthreport BETWEEN 1 AND 4
), bal AS (
    SELECT DISTINCT * FROM balance_sheets WHERE status = 1 AND lengthreport BETWEEN 1 AND 4
), j AS (
    SELECT inc.ticker, inc.yearreport, inc.lengthreport,
           split_part(i.icbcodepath, '/', 2) AS l2c, split_part(i.icbnamepath, '/', 2) AS l2n,
           CASE split_part(i.icbcodepath, '/', 2) WHEN '8300' THEN isb38 WHEN '8500' THEN isi64
                ELSE isa3 END AS netsale,
           CASE split_part(i.icbcodepath, '/', 2) WHEN '8300' THEN isb27 WHEN '8500' THEN isi100
                ELSE isa5 END AS gross_profit,
           isa20 AS net_profit, isa16 AS profit_before_tax, bsa78 AS equity
    FROM inc JOIN bal ON inc.ticker = bal.ticker AND inc.yearreport = bal.yearreport
                     AND inc.lengthreport = bal.lengthreport
             JOIN organizations o ON inc.ticker = o.ticker
             JOIN icb_industries i ON o.icbcode = i.icbcode
), p AS (
    SELECT *, lag(netsale) OVER w AS pn, lag(net_profit) OVER w AS pp, lag(equity) OVER w AS pe,
           lag(gross_profit) OVER w AS pg, lag(profit_before_tax) OVER w AS pt
    FROM j WINDOW w AS (PARTITION BY ticker ORDER BY yearreport, lengthreport)
)
SELECT ticker, yearreport, lengthreport,
       netsale / nullif(coalesce(pn, netsale), 0) - 1 AS netsale,
       net_profit / nullif(coalesce(pp, net_profit), 0) - 1 AS net_profit,
       equity / nullif(coalesce(pe, equity), 0) - 1 AS equity,
       gross_profit / nullif(coalesce(pg, gross_profit), 0) - 1 AS gross_profit,
       profit_before_tax / nullif(coalesce(pt, profit_before_tax), 0) - 1 AS profit_before_tax,
       l2c AS icbcode, l2n AS icbname
FROM p
