-- Liquidity rank score of every ticker for every bar date of a range.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
dates AS (
    SELECT DISTINCT tradingdate AS d FROM bars
    WHERE tradingdate BETWEEN DATE '2024-12-02' AND DATE '2024-12-20'
), h AS (
    SELECT dates.d, bars.ticker, bars.tradingdate, bars.close,
           row_number() OVER (PARTITION BY dates.d, bars.ticker ORDER BY bars.tradingdate DESC) AS rn
    FROM dates JOIN bars ON bars.tradingdate <= dates.d
), a AS (
    SELECT d, ticker, avg(CASE WHEN rn <= 10 THEN close END) AS average_price_10d
    FROM h GROUP BY d, ticker
)
SELECT d AS tradingdate, ticker, average_price_10d,
       100::DOUBLE * rank() OVER (PARTITION BY d ORDER BY average_price_10d ASC NULLS FIRST)
           / count(*) OVER (PARTITION BY d) AS liquidity
FROM a
