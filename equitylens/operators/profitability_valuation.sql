-- Price-to-book of each stock against the line that fits it to return on equity in its
-- level-2 industry, from quarters that ended at least 45 days before the business date.
WITH q AS (
    SELECT DISTINCT inc.ticker, inc.yearreport * 4 + inc.lengthreport AS number, isa20 AS profit, bsa78 AS equity
    FROM income_statements inc
    JOIN balance_sheets bal ON inc.ticker = bal.ticker AND inc.yearreport = bal.yearreport
                           AND inc.lengthreport = bal.lengthreport AND bal.status = 1
    WHERE inc.status = 1 AND inc.lengthreport BETWEEN 1 AND 4
      AND make_date(inc.yearreport, 1, 1) + to_months(3 * inc.lengthreport) - INTERVAL 1 DAY
          <= DATE '2024-12-20' - INTERVAL 45 DAY
), roes AS (
    SELECT ticker, sum(profit) / max_by(coalesce(equity, -1), number) AS roe
    FROM q WHERE number > (SELECT max(number) FROM q x WHERE x.ticker = q.ticker) - 4
    GROUP BY ticker HAVING count(profit) = 4 AND max_by(coalesce(equity, -1), number) > 0
), pbs AS (
    SELECT ticker, rtd25 AS pb FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) = 1
), c AS (
    SELECT r.ticker, split_part(i.icbcodepath, '/', 2) AS l2_code, roe, pb
    FROM roes r JOIN pbs USING (ticker) JOIN organizations o ON r.ticker = o.ticker
    JOIN icb_industries i ON o.icbcode = i.icbcode
    WHERE pb > 0 AND split_part(i.icbcodepath, '/', 2) <> ''
), lines AS (
    SELECT l2_code, count(*) AS companies,
           CASE WHEN count(*) >= 3 AND min(roe) < max(roe) THEN regr_slope(pb, roe) END AS slope,
           CASE WHEN count(*) >= 3 AND min(roe) < max(roe) THEN regr_intercept(pb, roe) END AS base
    FROM c GROUP BY l2_code
)
SELECT ticker, l2_code, companies, roe, pb, base + slope * roe AS fitted_pb,
       CASE WHEN base + slope * roe > 0 THEN pb / (base + slope * roe) - 1 END AS premium
FROM c JOIN lines USING (l2_code)
