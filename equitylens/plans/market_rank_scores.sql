-- Market-wide rank scores: scale * rank / n, NULL ranking lowest.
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
    SELECT ticker, rtd11 AS marcap
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
          FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
    WHERE k = 1
),
v AS (
    SELECT sig.ticker, average_price_10d, uptrend, accumulate_point, cash_flow,
           cash_flow_momentum, lr.marcap, count(*) OVER () AS n
    FROM sig LEFT JOIN lr ON sig.ticker = lr.ticker
), r AS (
    SELECT ticker, n,
           rank() OVER (ORDER BY average_price_10d ASC NULLS FIRST) AS r_price,
           rank() OVER (ORDER BY marcap ASC NULLS FIRST) AS r_cap,
           rank() OVER (ORDER BY uptrend ASC NULLS FIRST) AS r_up,
           rank() OVER (ORDER BY accumulate_point ASC NULLS FIRST) AS r_acc,
           rank() OVER (ORDER BY cash_flow ASC NULLS FIRST) AS r_cf,
           rank() OVER (ORDER BY cash_flow_momentum ASC NULLS FIRST) AS r_cfm
    FROM v
)
SELECT ticker,
       100::DOUBLE * r_price / n AS liquidity,
       100::DOUBLE * r_cap / n AS marcap_rank,
       100::DOUBLE * r_up / n AS uptrend_rank,
       100::DOUBLE * r_acc / n AS accumulate_rank,
       (100::DOUBLE * r_acc / n + 100::DOUBLE * r_up / n) / 2 AS buy_point,
       10::DOUBLE * r_cf / n AS cash_flow_rank,
       10::DOUBLE * r_cfm / n AS cash_flow_momentum_rank
FROM r
