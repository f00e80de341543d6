-- A daily price index of each level-2 industry from its companies' changes, weighted by
-- their market caps on the dates of their previous bars.
WITH latest AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, closeprice AS close, volume, highestprice, lowestprice,
           row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate ORDER BY updated_at DESC) AS k
    FROM stock_prices
), moves AS (
    SELECT ticker, tradingdate, lag(tradingdate) OVER w AS previous, close / lag(close) OVER w - 1 AS change
    FROM latest
    WHERE k = 1 AND close > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(highestprice < lowestprice, false)
    WINDOW w AS (PARTITION BY ticker ORDER BY tradingdate)
), caps AS (
    SELECT ticker, tradingdate AS previous, any_value(rtd11) AS market_cap
    FROM daily_ratios GROUP BY ALL HAVING market_cap > 0
), daily AS (
    SELECT split_part(i.icbcodepath, '/', 2) AS l2_code, m.tradingdate, count(*) AS members,
           sum(change * market_cap) / sum(market_cap) AS change
    FROM moves m JOIN caps c ON m.ticker = c.ticker AND m.previous = c.previous
    JOIN organizations o ON m.ticker = o.ticker JOIN icb_industries i ON o.icbcode = i.icbcode
    WHERE split_part(i.icbcodepath, '/', 2) <> '' GROUP BY ALL
)
SELECT l2_code, tradingdate, members, change,
       100 * exp(sum(ln(1 + change)) OVER (PARTITION BY l2_code ORDER BY tradingdate)) AS index_value
FROM daily
