-- Rising and falling stocks, new highs and lows of each day, per level-2 industry and for all.
WITH latest AS (
    SELECT upper(trim(ticker)) AS ticker, tradingdate, closeprice AS close, volume, highestprice, lowestprice,
           row_number() OVER (PARTITION BY upper(trim(ticker)), tradingdate ORDER BY updated_at DESC) AS k
    FROM stock_prices
), bars AS (
    SELECT ticker, tradingdate, close FROM latest
    WHERE k = 1 AND close > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(highestprice < lowestprice, false)
), industry AS (
    SELECT o.ticker, split_part(i.icbcodepath, '/', 2) AS l2_code
    FROM organizations o JOIN icb_industries i ON o.icbcode = i.icbcode
), signs AS (
    SELECT b.ticker, b.tradingdate, l2_code, close, lag(close) OVER w AS previous,
           row_number() OVER w AS known,
           max(close) OVER (w ROWS BETWEEN 239 PRECEDING AND 1 PRECEDING) AS highest,
           min(close) OVER (w ROWS BETWEEN 239 PRECEDING AND 1 PRECEDING) AS lowest,
           avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS average
    FROM bars b LEFT JOIN industry USING (ticker)
    WINDOW w AS (PARTITION BY b.ticker ORDER BY b.tradingdate)
), levels AS (
    SELECT * FROM signs WHERE l2_code <> ''
    UNION ALL
    SELECT * REPLACE ('ALL' AS l2_code) FROM signs
)
SELECT tradingdate, l2_code, count(*) AS tickers,
       count(*) FILTER (close > previous) AS advances,
       count(*) FILTER (close < previous) AS declines,
       count(*) FILTER (known >= 240 AND close > highest) AS new_highs,
       count(*) FILTER (known >= 240 AND close < lowest) AS new_lows,
       count(*) FILTER (known >= 50 AND close > average + 1e-9 * close) AS above_average
FROM levels GROUP BY ALL
