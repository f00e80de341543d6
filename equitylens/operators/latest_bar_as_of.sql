-- Each ticker's newest bar at or before the business date, with its age.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
)
SELECT ticker, tradingdate, open, high, low, close, volume,
       CAST(date_diff('day', tradingdate, DATE '2024-12-20') AS INTEGER) AS days_stale
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
      FROM bars WHERE tradingdate <= DATE '2024-12-20')
WHERE k = 1
