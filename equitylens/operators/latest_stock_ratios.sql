-- Each ticker's newest daily ratios at or before the business date.
SELECT ticker, tradingdate AS ratio_date, rtd11 AS marcap, rtd3 AS outstanding_shares,
       rtd5 AS free_float, rtd14 AS eps, rtd21 AS pe, rtd25 AS pb, rtd30 AS ev_ebitda,
       rtd7 AS book_value, rtd21 / nullif(rtd14, 0) AS peg
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
      FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
WHERE k = 1
