-- Trailing figures of each date as its evening's run saw them and as all deliveries give
-- them, where these differ.
WITH dates AS (
    SELECT DISTINCT tradingdate AS d FROM stock_prices
    WHERE tradingdate BETWEEN DATE '2024-12-02' AND DATE '2024-12-20'
), seen AS (
    SELECT d, 'then' AS seen, p.* FROM stock_prices p JOIN dates
        ON tradingdate <= d AND timezone('UTC', updated_at) < d + INTERVAL 1 DAY
    UNION ALL
    SELECT d, 'now', p.* FROM stock_prices p JOIN dates ON tradingdate <= d
), bars AS (
    SELECT d, seen, ticker, tradingdate, max_by(struct_pack(c := closeprice, v := volume), updated_at) AS bar
    FROM seen WHERE tradingdate > d - INTERVAL 400 DAY GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY d, seen, ticker ORDER BY tradingdate DESC) AS rn FROM bars
), figures AS (
    SELECT d, ticker, seen, max(bar.c) FILTER (rn = 1) AS c, avg(bar.c) FILTER (rn <= 50) AS a,
           CAST(sum(bar.v) FILTER (rn <= 20) AS BIGINT) AS v
    FROM ranked GROUP BY ALL
)
SELECT n.d AS tradingdate, n.ticker, t.c AS closeprice_then, n.c AS closeprice_now,
       t.a AS average_price_50d_then, n.a AS average_price_50d_now,
       t.v AS total_volume_20d_then, n.v AS total_volume_20d_now
FROM figures n LEFT JOIN figures t ON n.d = t.d AND n.ticker = t.ticker AND t.seen = 'then'
WHERE n.seen = 'now' AND (n.c IS DISTINCT FROM t.c OR n.v IS DISTINCT FROM t.v
    OR (n.a IS DISTINCT FROM t.a AND coalesce(abs(n.a - t.a) >= 1e-9 * abs(n.a), true)))
