-- Quarter-hour bars from the snapshots delivered during each trading day.
WITH s AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, timezone('UTC', updated_at) AS arrived, closeprice, volume,
           time_bucket(INTERVAL 15 MINUTE, timezone('UTC', updated_at)) AS bar_start
    FROM stock_prices
    WHERE CAST(timezone('UTC', updated_at) AS DATE) = tradingdate AND closeprice > 0 AND volume >= 0
), bars AS (
    SELECT ticker, tradingdate, bar_start, min_by(closeprice, arrived) AS open, max(closeprice) AS high,
           min(closeprice) AS low, max_by(closeprice, arrived) AS close, max_by(volume, arrived) AS traded
    FROM s GROUP BY ALL
)
SELECT ticker, bar_start, open, high, low, close,
       traded - coalesce(lag(traded) OVER (PARTITION BY ticker, tradingdate ORDER BY bar_start), 0) AS volume
FROM bars
