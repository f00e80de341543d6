-- Value score over ratio rows dated up to the business date.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
    FROM (SELECT DISTINCT * FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
), s AS (
    SELECT ticker,
           max(CASE WHEN rn = 1 THEN rtd21 END) AS pe, avg(rtd21) AS pe_mean,
           stddev_samp(rtd21) AS pe_sd,
           max(CASE WHEN rn = 1 THEN rtd25 END) AS pb, avg(rtd25) AS pb_mean,
           stddev_samp(rtd25) AS pb_sd
    FROM r WHERE rn <= 400 GROUP BY ticker
), p AS (
    SELECT *,
           CASE WHEN pe IS NULL OR pe_sd IS NULL THEN 0
                WHEN pe <= pe_mean - 2 * pe_sd THEN 4 WHEN pe <= pe_mean - pe_sd THEN 3
                WHEN pe <= pe_mean THEN 2 WHEN pe <= pe_mean + pe_sd THEN 1 ELSE 0 END AS pe_pts,
           CASE WHEN pb IS NULL OR pb_sd IS NULL THEN 0
                WHEN pb <= pb_mean - 2 * pb_sd THEN 4 WHEN pb <= pb_mean - pb_sd THEN 3
                WHEN pb <= pb_mean THEN 2 WHEN pb <= pb_mean + pb_sd THEN 1 ELSE 0 END AS pb_pts
    FROM s
)
SELECT ticker, pe, pe_mean, pe_sd, pb, pb_mean, pb_sd, (pe_pts + pb_pts) / 2.0::DOUBLE AS value,
       CASE WHEN (pe_pts + pb_pts) / 2.0 > 3.5 THEN 'A' WHEN (pe_pts + pb_pts) / 2.0 > 2.5 THEN 'B'
            WHEN (pe_pts + pb_pts) / 2.0 > 1.5 THEN 'C' ELSE 'D' END AS value_grade
FROM p
