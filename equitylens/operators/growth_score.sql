-- Sector-aware growth score from each ticker's latest quarter.
WITH inc AS (
    SELECT * FROM (
        SELECT *, lag(isa3) OVER w AS p_isa3,
           lag(isa5) OVER w AS p_isa5,
           lag(isa16) OVER w AS p_isa16,
           lag(isb27) OVER w AS p_isb27,
           lag(isb38) OVER w AS p_isb38,
           lag(isi64) OVER w AS p_isi64,
           lag(isi100) OVER w AS p_isi100,
               row_number() OVER (PARTITION BY ticker ORDER BY yearreport DESC, lengthreport DESC) AS k
        FROM (SELECT * FROM (
                  SELECT *, row_number() OVER (PARTITION BY ticker, yearreport, lengthreport
                                               ORDER BY status DESC) AS v
                  FROM (SELECT DISTINCT * FROM income_statements WHERE lengthreport BETWEEN 1 AND 4))
              WHERE v = 1)
        WINDOW w AS (PARTITION BY ticker, lengthreport ORDER BY yearreport))
    WHERE k = 1
),
bal AS (
    SELECT * FROM (
        SELECT *, lag(bsa53) OVER w AS p_bsa53,
           lag(bsa80) OVER w AS p_bsa80,
               row_number() OVER (PARTITION BY ticker ORDER BY yearreport DESC, lengthreport DESC) AS k
        FROM (SELECT * FROM (
                  SELECT *, row_number() OVER (PARTITION BY ticker, yearreport, lengthreport
                                               ORDER BY status DESC) AS v
                  FROM (SELECT DISTINCT * FROM balance_sheets WHERE lengthreport BETWEEN 1 AND 4))
              WHERE v = 1)
        WINDOW w AS (PARTITION BY ticker, lengthreport ORDER BY yearreport))
    WHERE k = 1
),
gi AS (SELECT ticker, comtypecode,
           CASE WHEN isa3 < p_isa3 THEN 0
                WHEN p_isa3 = 0 THEN NULL ELSE abs(isa3 / p_isa3 - 1) END AS g_isa3,
           CASE WHEN isa5 < p_isa5 THEN 0
                WHEN p_isa5 = 0 THEN NULL ELSE abs(isa5 / p_isa5 - 1) END AS g_isa5,
           CASE WHEN isa16 < p_isa16 THEN 0
                WHEN p_isa16 = 0 THEN NULL ELSE abs(isa16 / p_isa16 - 1) END AS g_isa16,
           CASE WHEN isb27 < p_isb27 THEN 0
                WHEN p_isb27 = 0 THEN NULL ELSE abs(isb27 / p_isb27 - 1) END AS g_isb27,
           CASE WHEN isb38 < p_isb38 THEN 0
                WHEN p_isb38 = 0 THEN NULL ELSE abs(isb38 / p_isb38 - 1) END AS g_isb38,
           CASE WHEN isi64 < p_isi64 THEN 0
                WHEN p_isi64 = 0 THEN NULL ELSE abs(isi64 / p_isi64 - 1) END AS g_isi64,
           CASE WHEN isi100 < p_isi100 THEN 0
                WHEN p_isi100 = 0 THEN NULL ELSE abs(isi100 / p_isi100 - 1) END AS g_isi100
       FROM inc),
gb AS (SELECT ticker,
           CASE WHEN bsa53 < p_bsa53 THEN 0
                WHEN p_bsa53 = 0 THEN NULL ELSE abs(bsa53 / p_bsa53 - 1) END AS g_bsa53,
           CASE WHEN bsa80 < p_bsa80 THEN 0
                WHEN p_bsa80 = 0 THEN NULL ELSE abs(bsa80 / p_bsa80 - 1) END AS g_bsa80
       FROM bal),
p AS (SELECT gi.ticker, comtypecode,
           CASE WHEN g_isa3 IS NULL THEN NULL WHEN g_isa3 >= 0.30 THEN 4 WHEN g_isa3 >= 0.15 THEN 3
                WHEN g_isa3 >= 0.075 THEN 2 WHEN g_isa3 > 0 THEN 1 ELSE 0 END AS pisa3,
           CASE WHEN g_isa5 IS NULL THEN NULL WHEN g_isa5 >= 0.30 THEN 4 WHEN g_isa5 >= 0.15 THEN 3
                WHEN g_isa5 >= 0.075 THEN 2 WHEN g_isa5 > 0 THEN 1 ELSE 0 END AS pisa5,
           CASE WHEN g_isa16 IS NULL THEN NULL WHEN g_isa16 >= 0.30 THEN 4 WHEN g_isa16 >= 0.15 THEN 3
                WHEN g_isa16 >= 0.075 THEN 2 WHEN g_isa16 > 0 THEN 1 ELSE 0 END AS pisa16,
           CASE WHEN g_isb27 IS NULL THEN NULL WHEN g_isb27 >= 0.30 THEN 4 WHEN g_isb27 >= 0.15 THEN 3
                WHEN g_isb27 >= 0.075 THEN 2 WHEN g_isb27 > 0 THEN 1 ELSE 0 END AS pisb27,
           CASE WHEN g_isb38 IS NULL THEN NULL WHEN g_isb38 >= 0.30 THEN 4 WHEN g_isb38 >= 0.15 THEN 3
                WHEN g_isb38 >= 0.075 THEN 2 WHEN g_isb38 > 0 THEN 1 ELSE 0 END AS pisb38,
           CASE WHEN g_isi64 IS NULL THEN NULL WHEN g_isi64 >= 0.30 THEN 4 WHEN g_isi64 >= 0.15 THEN 3
                WHEN g_isi64 >= 0.075 THEN 2 WHEN g_isi64 > 0 THEN 1 ELSE 0 END AS pisi64,
           CASE WHEN g_isi100 IS NULL THEN NULL WHEN g_isi100 >= 0.30 THEN 4 WHEN g_isi100 >= 0.15 THEN 3
                WHEN g_isi100 >= 0.075 THEN 2 WHEN g_isi100 > 0 THEN 1 ELSE 0 END AS pisi100,
           CASE WHEN g_bsa53 IS NULL THEN NULL WHEN g_bsa53 >= 0.30 THEN 4 WHEN g_bsa53 >= 0.15 THEN 3
                WHEN g_bsa53 >= 0.075 THEN 2 WHEN g_bsa53 > 0 THEN 1 ELSE 0 END AS pbsa53,
           CASE WHEN g_bsa80 IS NULL THEN NULL WHEN g_bsa80 >= 0.30 THEN 4 WHEN g_bsa80 >= 0.15 THEN 3
                WHEN g_bsa80 >= 0.075 THEN 2 WHEN g_bsa80 > 0 THEN 1 ELSE 0 END AS pbsa80
      FROM gi JOIN gb ON gi.ticker = gb.ticker),
s AS (SELECT ticker, comtypecode,
          (CASE WHEN comtypecode = 'NH' THEN pisb38 WHEN comtypecode = 'BH' THEN pisi64 ELSE pisa3 END
           + CASE WHEN comtypecode = 'NH' THEN pisb27 WHEN comtypecode = 'BH' THEN pisi100 ELSE pisa5 END
           + pisa16 + pbsa53 + 2 * pbsa80) / 6.0::DOUBLE AS growth
      FROM p)
SELECT ticker, comtypecode, growth,
       CASE WHEN growth IS NULL THEN NULL WHEN growth > 3.5 THEN 'A' WHEN growth > 2.5 THEN 'B'
            WHEN growth > 1.5 THEN 'C' ELSE 'D' END AS growth_grade
FROM s
