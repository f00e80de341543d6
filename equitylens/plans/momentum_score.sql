-- Momentum: cash-flow-momentum rank score, RSI points and a money-flow point.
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
