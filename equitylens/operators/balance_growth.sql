-- Latest-quarter growth of total assets and paid-in capital (percent).
WITH b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, yearreport, lengthreport
                                     ORDER BY status DESC) AS v
        FROM (SELECT DISTINCT * FROM balance_sheets WHERE lengthreport BETWEEN 1 AND 4))
    WHERE v = 1
), p AS (
    SELECT *, lag(bsa53) OVER w AS p53, lag(bsa80) OVER w AS p80,
           row_number() OVER (PARTITION BY ticker ORDER BY yearreport DESC, lengthreport DESC) AS k
    FROM b WINDOW w AS (PARTITION BY ticker, lengthreport ORDER BY yearreport)
)
SELECT ticker, yearreport, lengthreport,
       CASE WHEN p53 IS NOT NULL THEN 100 * (bsa53 / nullif(p53, 0) - 1) END AS total_assets_growth,
       CASE WHEN p80 IS NOT NULL THEN 100 * (bsa80 / nullif(p80, 0) - 1) END
           AS paid_in_capital_growth
FROM p WHERE k = 1
