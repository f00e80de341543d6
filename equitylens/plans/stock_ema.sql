-- Seven smoothed closes per bar: the close blended with the mean of all
-- earlier closes of the ticker.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
m AS (
    SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY tradingdate
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM bars
)
SELECT ticker, tradingdate, close AS closeprice,
       (2::DOUBLE / 6) * close + (1 - 2::DOUBLE / 6) * m AS ema_5,
       (2::DOUBLE / 13) * close + (1 - 2::DOUBLE / 13) * m AS ema_12,
       (2::DOUBLE / 16) * close + (1 - 2::DOUBLE / 16) * m AS ema_15,
       (2::DOUBLE / 21) * close + (1 - 2::DOUBLE / 21) * m AS ema_20,
       (2::DOUBLE / 27) * close + (1 - 2::DOUBLE / 27) * m AS ema_26,
       (2::DOUBLE / 51) * close + (1 - 2::DOUBLE / 51) * m AS ema_50,
       (2::DOUBLE / 201) * close + (1 - 2::DOUBLE / 201) * m AS ema_200
FROM m
