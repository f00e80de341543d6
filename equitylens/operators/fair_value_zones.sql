-- Fair value per share and price zones on the business date.
WITH bars AS (
    SELECT ticker, tradingdate, openprice AS open, highestprice AS high, lowestprice AS low,
           closeprice AS close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, tradingdate
                                       ORDER BY updated_at DESC) AS k
          FROM stock_prices)
    WHERE k = 1
),
c AS (
    SELECT ticker, close
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS k
          FROM bars WHERE tradingdate <= DATE '2024-12-20')
    WHERE k = 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tradingdate DESC) AS rn
    FROM (SELECT DISTINCT * FROM daily_ratios WHERE tradingdate <= DATE '2024-12-20')
), m AS (
    SELECT ticker, avg(rtd21) AS pe, avg(rtd25) AS pb FROM r WHERE rn <= 240 GROUP BY ticker
), bv AS (SELECT ticker, rtd7 AS book_value FROM r WHERE rn = 1),
v AS (
    SELECT c.ticker, c.close,
           CASE WHEN o.comtypecode IN ('CK', 'BH', 'NH') THEN m.pb * bv.book_value / 1000
                ELSE m.pe * bv.book_value / 1000 END AS stock_valuation
    FROM c LEFT JOIN m ON c.ticker = m.ticker LEFT JOIN bv ON c.ticker = bv.ticker
           LEFT JOIN organizations o ON c.ticker = o.ticker
)
SELECT ticker, close, stock_valuation, 0.8::DOUBLE * stock_valuation AS buy_zone,
       stock_valuation AS attractive_zone, 1.2::DOUBLE * stock_valuation AS tracking_zone,
       CASE WHEN 1.2::DOUBLE * close / 1000 > 1.5::DOUBLE * stock_valuation
            THEN 1.2::DOUBLE * close / 1000 ELSE 1.5::DOUBLE * stock_valuation END AS sell_zone
FROM v
