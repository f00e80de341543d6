-- The daily stock overview on the business date: trailing statistics,
-- signals, latest ratios, sector multiples, fair-value zones, balance growth
-- and market rank scores of every ticker with a bar through the date.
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
lr AS (
    SELECT ticker, rtd11 AS marcap, rtd3 AS outstanding_shares, rtd5 AS free_float,
           rtd14 AS eps, rtd21 AS pe, rtd25 AS pb, rtd30 AS ev_ebitda, rtd7 AS book_value,
           rtd21 / nullif(rtd14, 0) AS peg
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
          FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
    WHERE k = 1
), rr AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
    FROM (SELECT DISTINCT * FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
), mult AS (
    SELECT m.ticker, o.comtypecode,
           CASE WHEN o.comtypecode IN ('CK', 'BH', 'NH') THEN NULL ELSE m.pe END AS average_pe_12m,
           CASE WHEN o.comtypecode IN ('CK', 'BH', 'NH') THEN m.pb END AS average_pb_12m
    FROM (SELECT ticker, avg(rtd21) AS pe, avg(rtd25) AS pb FROM rr WHERE rn <= 240
          GROUP BY ticker) m
    LEFT JOIN organizations o ON m.ticker = o.ticker
), bal AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, yearreport, lengthreport
                                     ORDER BY status DESC) AS v
        FROM (SELECT DISTINCT * FROM balance_sheets WHERE lengthreport BETWEEN 1 AND 4))
    WHERE v = 1
), bg AS (
    SELECT ticker,
           CASE WHEN p53 IS NOT NULL THEN 100 * (bsa53 / nullif(p53, 0) - 1) END
               AS total_assets_growth,
           CASE WHEN p80 IS NOT NULL THEN 100 * (bsa80 / nullif(p80, 0) - 1) END
               AS paid_in_capital_growth
    FROM (SELECT *, lag(bsa53) OVER w AS p53, lag(bsa80) OVER w AS p80,
                 row_number() OVER (PARTITION BY ticker ORDER BY yearreport DESC,
                                    lengthreport DESC) AS k
          FROM bal WINDOW w AS (PARTITION BY ticker, lengthreport ORDER BY yearreport))
    WHERE k = 1
), base AS (
    SELECT sig.*,
           CASE WHEN closeprice IS NOT NULL AND perfomance_6 IS NOT NULL
                THEN 100 * (closeprice / nullif(perfomance_6, 0) - 1) ELSE 0 END
               AS stock_perfomance_5d,
           lr.marcap, lr.outstanding_shares, lr.free_float, lr.eps, lr.pe, lr.pb, lr.ev_ebitda,
           lr.book_value, lr.peg, mult.average_pe_12m, mult.average_pb_12m,
           CASE WHEN mult.comtypecode IN ('CK', 'BH', 'NH')
                THEN mult.average_pb_12m * lr.book_value / 1000
                ELSE mult.average_pe_12m * lr.book_value / 1000 END AS stock_valuation,
           bg.total_assets_growth, bg.paid_in_capital_growth,
           count(*) OVER () AS v_total_stock
    FROM sig LEFT JOIN lr ON sig.ticker = lr.ticker LEFT JOIN mult ON sig.ticker = mult.ticker
             LEFT JOIN bg ON sig.ticker = bg.ticker
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY uptrend ASC NULLS FIRST) AS uptrend_rank_tmp,
           rank() OVER (ORDER BY marcap ASC NULLS FIRST) AS marcap_rank_tmp,
           rank() OVER (ORDER BY average_price_10d ASC NULLS FIRST) AS average_price_10d_rank_tmp,
           rank() OVER (ORDER BY accumulate_point ASC NULLS FIRST) AS accumulate_point_rank_tmp,
           rank() OVER (ORDER BY cash_flow_momentum ASC NULLS FIRST)
               AS cash_flow_momentum_rank_tmp,
           rank() OVER (ORDER BY cash_flow ASC NULLS FIRST) AS cash_flow_rank_tmp
    FROM base
)
SELECT openprice, volume AS totalmatchvolume, ticker, closeprice, perfomance_6, perfomance_21,
       perfomance_120, perfomance_240, stock_perfomance_5d, average_price_10d,
       stddev_close_10d AS v_stddev_close_price, average_price_20d, average_volume_20d,
       average_price_50d, average_volume_50d, accumulate_point, barindex, uptrend, cash_flow,
       CAST(cash_flow_momentum AS DOUBLE) AS cash_flow_momentum, marcap, outstanding_shares,
       free_float, eps, pe, pb, ev_ebitda, book_value, average_pe_12m, average_pb_12m,
       stock_valuation, 0.8::DOUBLE * stock_valuation AS buy_zone,
       stock_valuation AS attractive_zone, 1.2::DOUBLE * stock_valuation AS tracking_zone,
       CASE WHEN 1.2::DOUBLE * closeprice / 1000 > 1.5::DOUBLE * stock_valuation
            THEN 1.2::DOUBLE * closeprice / 1000 ELSE 1.5::DOUBLE * stock_valuation END
           AS sell_zone,
       total_assets_growth, paid_in_capital_growth, peg, uptrend_rank_tmp, marcap_rank_tmp,
       average_price_10d_rank_tmp, accumulate_point_rank_tmp, cash_flow_momentum_rank_tmp,
       cash_flow_rank_tmp, v_total_stock,
       100::DOUBLE * average_price_10d_rank_tmp / v_total_stock AS liquidity,
       100::DOUBLE * marcap_rank_tmp / v_total_stock AS marcap_rank,
       (100::DOUBLE * accumulate_point_rank_tmp / v_total_stock
        + 100::DOUBLE * uptrend_rank_tmp / v_total_stock) / 2 AS buy_point,
       100::DOUBLE * uptrend_rank_tmp / v_total_stock AS uptrend_rank,
       10::DOUBLE * cash_flow_rank_tmp / v_total_stock AS cash_flow_rank,
       10::DOUBLE * cash_flow_momentum_rank_tmp / v_total_stock AS cash_flow_momentum_rank,
       DATE '2024-12-20' AS tradingdate
FROM ranked
