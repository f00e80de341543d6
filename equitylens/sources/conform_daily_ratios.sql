-- Readable daily ratios, one row per (ticker, tradingdate).
SELECT DISTINCT ticker, tradingdate, rtd3 AS shares, rtd5 AS free_float, rtd7 AS book_value,
       rtd11 AS market_cap, rtd14 AS eps, rtd21 AS pe, rtd25 AS pb, rtd30 AS ev_ebitda
FROM daily_ratios
