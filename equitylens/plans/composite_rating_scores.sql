-- The composite rating's scores and grades on the business date (without
-- the row id and the run date): growth rank among rated tickers over the
-- number of quoted tickers, blended with momentum.
WITH growth AS (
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
), value AS (
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
    FROM (SELECT DISTINCT * FROM daily_ratios )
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
), momentum AS (
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
h AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn,
           avg(close) OVER (PARTITION BY ticker ORDER BY tradingdate
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM bars WHERE tradingdate <= DATE '2024-12-20'
), t AS (
    SELECT ticker,
           max(CASE WHEN rn = 1 THEN close END) AS closeprice,
           max(CASE WHEN rn = 1 THEN open END) AS openprice,
           max(CASE WHEN rn = 1 THEN volume END) AS volume,
           max(CASE WHEN rn = 6 THEN close END) AS perfomance_6,
           max(CASE WHEN rn = 21 THEN close END) AS perfomance_21,
           max(CASE WHEN rn = 120 THEN close END) AS perfomance_120,
           max(CASE WHEN rn = 240 THEN close END) AS perfomance_240,
           avg(CASE WHEN rn <= 10 THEN close END) AS average_price_10d,
           stddev_samp(CASE WHEN rn <= 10 THEN close END) AS stddev_close_10d,
           avg(CASE WHEN rn <= 20 THEN close END) AS average_price_20d,
           avg(CASE WHEN rn <= 50 THEN close END) AS average_price_50d,
           avg(CASE WHEN rn <= 20 THEN volume END) AS average_volume_20d,
           avg(CASE WHEN rn <= 50 THEN volume END) AS average_volume_50d,
           CAST(sum(CASE WHEN rn <= 20 THEN volume END) AS BIGINT) AS total_volume_20d,
           count(CASE WHEN rn <= 400 THEN 1 END) AS barindex
    FROM h GROUP BY ticker
), e AS (
    SELECT ticker,
       (2::DOUBLE / 6) * close + (1 - 2::DOUBLE / 6) * m AS ema_5,
       (2::DOUBLE / 13) * close + (1 - 2::DOUBLE / 13) * m AS ema_12,
       (2::DOUBLE / 16) * close + (1 - 2::DOUBLE / 16) * m AS ema_15,
       (2::DOUBLE / 21) * close + (1 - 2::DOUBLE / 21) * m AS ema_20,
       (2::DOUBLE / 27) * close + (1 - 2::DOUBLE / 27) * m AS ema_26,
       (2::DOUBLE / 51) * close + (1 - 2::DOUBLE / 51) * m AS ema_50,
       (2::DOUBLE / 201) * close + (1 - 2::DOUBLE / 201) * m AS ema_200
    FROM h WHERE tradingdate = DATE '2024-12-20'
), sig AS (
    SELECT t.*, e.ema_5, e.ema_15, e.ema_20, e.ema_50, e.ema_200,
           CASE WHEN stddev_close_10d IS NOT NULL AND stddev_close_10d <> 0
                THEN ema_20 / stddev_close_10d ELSE 0 END AS accumulate_point,
           CASE WHEN ema_200 IS NOT NULL AND ema_200 <> 0
                THEN (ema_5 + ema_15 - ema_20 - ema_50) / ema_200 ELSE 0 END AS uptrend,
           CASE WHEN barindex > 200
                THEN (ema_15 - ema_50) / nullif(ema_200, 0) + (ema_5 - ema_20) / nullif(ema_200, 0)
                ELSE 0 END AS cash_flow,
           CASE WHEN total_volume_20d > 10000
                THEN (ema_15 - ema_50) / nullif(ema_200, 0) + (ema_5 - ema_20) / nullif(ema_200, 0)
                ELSE -999 END AS cash_flow_momentum
    FROM t LEFT JOIN e ON t.ticker = e.ticker
),
q AS (
    SELECT DISTINCT ticker, tradingdate, 'HOSE' AS exchange, highestpriceadjusted AS high,
           lowestpriceadjusted AS low, closepriceadjusted AS close, totalmatchvolume AS volume
    FROM hose_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'HNX', highestpriceadjusted, lowestpriceadjusted,
           closepriceadjusted, totalmatchvolume
    FROM hnx_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
    UNION ALL
    SELECT DISTINCT ticker, tradingdate, 'UPCOM', highestprice, lowestprice, closeprice,
           totalmatchvolume
    FROM upcom_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
), qr AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC, exchange) AS rn
    FROM q
), cmf AS (
    SELECT ticker,
           CAST(sum(CASE WHEN rn <= 50 THEN volume END) AS BIGINT) AS total_volume,
           sum(CASE WHEN rn <= 50 AND high > low AND volume > 0
                    THEN coalesce(((close - low) - (high - close)) / (high - low) * volume, 0)
                    ELSE 0 END) AS flow_sum,
           count(CASE WHEN rn <= 400 THEN 1 END) AS bars
    FROM qr GROUP BY ticker
),
rk AS (
    SELECT ticker,
           10::DOUBLE * rank() OVER (ORDER BY cash_flow_momentum ASC NULLS FIRST)
               / count(*) OVER () AS cfm_rank_score
    FROM sig
), d AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY tradingdate) AS ch
    FROM bars WHERE tradingdate <= DATE '2024-12-20'
), g AS (
    SELECT *, CASE WHEN ch > 0 THEN ch ELSE 0 END AS gain,
              CASE WHEN ch < 0 THEN -ch ELSE 0 END AS loss,
              row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
    FROM d
), rs AS (
    SELECT ticker, 100 - 100 / (1 + avg(gain) / nullif(avg(loss), 0)) AS rsi
    FROM g WHERE k <= 14 GROUP BY ticker
), m AS (
    SELECT rk.ticker, cfm_rank_score, rs.rsi,
           CASE WHEN total_volume > 0 THEN flow_sum / total_volume ELSE 0 END AS money_flow
    FROM rk JOIN rs ON rk.ticker = rs.ticker JOIN cmf ON rk.ticker = cmf.ticker
), s AS (
    SELECT *, CASE WHEN rsi IS NULL THEN NULL
                   ELSE 0.8::DOUBLE * cfm_rank_score
                        + CASE WHEN rsi > 85 THEN 0 ELSE 0.01177::DOUBLE * rsi END
                        + CASE WHEN money_flow > 0.1 THEN 1 ELSE 0 END END AS momentum
    FROM m
)
SELECT ticker, cfm_rank_score, rsi, money_flow, momentum,
       CASE WHEN momentum IS NULL OR momentum > 10 THEN 'N/A'
            WHEN momentum >= 9 THEN 'A' WHEN momentum >= 8 THEN 'B'
            WHEN momentum >= 7 THEN 'C' ELSE 'D' END AS momentum_grade
FROM s
), quoted AS (
    SELECT count(DISTINCT ticker) AS n FROM (
        SELECT ticker FROM hose_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
        UNION ALL SELECT ticker FROM hnx_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20'
        UNION ALL SELECT ticker FROM upcom_quotes WHERE status = 1 AND tradingdate <= DATE '2024-12-20')
), rated AS (
    SELECT g.ticker, g.growth, v.value, m.momentum, g.growth_grade, v.value_grade,
           m.momentum_grade,
           rank() OVER (ORDER BY g.growth ASC NULLS FIRST) AS growth_rank
    FROM growth g JOIN value v ON g.ticker = v.ticker JOIN momentum m ON g.ticker = m.ticker
    WHERE g.growth IS NOT NULL
), scored AS (
    SELECT rated.*, (10::DOUBLE * growth_rank / quoted.n + momentum) / 2 AS dsc_rating
    FROM rated, quoted
)
SELECT ticker, DATE '2024-12-20' AS tradingdate, growth, value, momentum, dsc_rating,
       growth_grade, value_grade, momentum_grade,
       CASE WHEN dsc_rating IS NULL THEN 'N/A' WHEN dsc_rating >= 8 THEN 'A'
            WHEN dsc_rating >= 6.5 THEN 'B' WHEN dsc_rating >= 5 THEN 'C'
            WHEN dsc_rating >= 0 THEN 'D' END AS rating_grade
FROM scored
