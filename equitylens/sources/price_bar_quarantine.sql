-- Latest deliveries per normalised (ticker, tradingdate) that are unusable,
-- with the first reason that applies.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate
                                 ORDER BY updated_at DESC) AS k
    FROM stock_prices
)
SELECT upper(trim(ticker)) AS ticker, tradingdate, openprice AS open, highestprice AS high,
       lowestprice AS low, closeprice AS close, volume,
       timezone('UTC', updated_at) AS updated_at,
       CASE WHEN closeprice IS NULL THEN 'null_close'
            WHEN closeprice <= 0 THEN 'nonpositive_close'
            WHEN volume < 0 THEN 'negative_volume'
            ELSE 'high_below_low' END AS reason
FROM latest
WHERE k = 1
  AND (closeprice IS NULL OR closeprice <= 0 OR coalesce(volume < 0, false)
       OR coalesce(highestprice < lowestprice, false))
