-- Statement keys carrying more than one version.
WITH v AS (
    SELECT 'income' AS statement, * FROM (SELECT DISTINCT ticker, yearreport, lengthreport, status
                                          FROM income_statements)
    UNION ALL
    SELECT 'balance', * FROM (SELECT DISTINCT ticker, yearreport, lengthreport, status
                              FROM balance_sheets)
)
SELECT statement, ticker, yearreport, lengthreport, count(*) AS versions,
       count(*) FILTER (WHERE status = 1) AS active_versions
FROM v GROUP BY statement, ticker, yearreport, lengthreport
HAVING count(*) >= 2
