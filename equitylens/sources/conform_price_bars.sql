-- One clean bar per normalised (ticker, tradingdate): the latest delivery,
-- unless that delivery is unusable.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate
                                 ORDER BY updated_at DESC) AS k
    FROM stock_prices
)
SELECT upper(trim(ticker)) AS ticker, tradingdate, openprice AS open, highestprice AS high,
       lowestprice AS low, closeprice AS close, volume,
       timezone('UTC', updated_at) AS updated_at
FROM latest
WHERE k = 1
  AND closeprice IS NOT NULL AND closeprice > 0
  AND NOT coalesce(volume < 0, false)
  AND NOT coalesce(highestprice < lowestprice, false)
