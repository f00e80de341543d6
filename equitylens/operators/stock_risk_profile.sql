-- Volatility, deepest fall and beta over each ticker's 240 newest clean bars.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate ORDER BY updated_at DESC) AS k
    FROM stock_prices WHERE tradingdate <= DATE '2024-12-20'
), b AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, closeprice AS c FROM latest
    WHERE k = 1 AND closeprice > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(highestprice < lowestprice, false)
    QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY tradingdate DESC) <= 240
), l AS (
    SELECT o.ticker, split_part(i.icbcodepath, '/', 2) AS l2_code
    FROM organizations o JOIN icb_industries i ON o.icbcode = i.icbcode
), x AS (
    SELECT DISTINCT icbcode, tradingdate, nullif(closeindex, 0) AS level
    FROM industry_indexes WHERE comgroupcode = 'HOHAUP'
), s AS (
    SELECT b.ticker, l2_code, c / lag(c) OVER w - 1 AS r, level / lag(level) OVER w - 1 AS m,
           c / max(c) OVER (w ROWS UNBOUNDED PRECEDING) - 1 AS fall
    FROM b LEFT JOIN l ON b.ticker = l.ticker
           LEFT JOIN x ON l2_code = x.icbcode AND b.tradingdate = x.tradingdate
    WINDOW w AS (PARTITION BY b.ticker ORDER BY b.tradingdate)
)
SELECT ticker, count(*) AS bars, stddev_samp(r) AS volatility, min(fall) AS max_drawdown,
       any_value(l2_code) AS l2_code, count(*) FILTER (r IS NOT NULL AND m IS NOT NULL) AS pairs,
       CASE WHEN min(m) FILTER (r IS NOT NULL) < max(m) FILTER (r IS NOT NULL)
            THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta
FROM s GROUP BY ticker
