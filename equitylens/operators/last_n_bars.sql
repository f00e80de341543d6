-- The newest 400 bars of every ticker up to the business date.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
)
SELECT ticker, tradingdate, CAST(rn AS INTEGER) AS rn, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
      FROM bars WHERE tradingdate <= DATE '2024-12-20')
WHERE rn <= 400
