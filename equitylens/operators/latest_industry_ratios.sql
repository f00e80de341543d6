-- Each industry's newest all-market ratios at or before the business date.
SELECT icbcode, tradingdate AS ratio_date, rsd11 AS marcap, rsd21 AS pe, rsd25 AS pb,
       rsd30 AS ev_ebitda, rsd36 AS dividend_yield
FROM (SELECT *, row_number() OVER (PARTITION BY icbcode ORDER BY tradingdate DESC) AS k
      FROM industry_ratios WHERE comgroupcode = 'HOHAUP' AND tradingdate <= DATE '2024-12-20')
WHERE k = 1
