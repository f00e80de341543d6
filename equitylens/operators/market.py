"""The market day by day: how broad a move was, and price indexes of industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Industry code under which the whole market is counted.
WHOLE_MARKET = "ALL"
BREADTH = ("tickers", "advances", "declines", "new_highs", "new_lows", "above_average")


def market_breadth(bars: DataFrame, ticker_industry: DataFrame, year: int = 240,
                   average: int = 50) -> DataFrame:
    """Rising and falling stocks, new highs and lows of each day, per level-2 industry
    and for the whole market (``ALL``).

    A close is a new high or low against the ``year - 1`` bars before it, and compared
    with the mean of the newest ``average`` bars; a ticker with fewer bars doesn't count
    there.  Tickers without an industry count in the whole market only.
    """
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    before = w.rowsBetween(1 - year, -1)
    recent = w.rowsBetween(1 - average, 0)
    close, known = F.col("close"), F.row_number().over(w)
    signs = bars.select("ticker", "tradingdate", "close").select(
        "ticker", "tradingdate",
        (close > F.lag("close").over(w)).alias("advances"),
        (close < F.lag("close").over(w)).alias("declines"),
        ((known >= year) & (close > F.max("close").over(before))).alias("new_highs"),
        ((known >= year) & (close < F.min("close").over(before))).alias("new_lows"),
        ((known >= average) & (close > F.avg("close").over(recent))).alias("above_average"))
    placed = signs.join(ticker_industry.select("ticker", "l2_code"), "ticker", "left")
    counts = placed.groupBy("tradingdate", F.nullif("l2_code", F.lit("")).alias("l2_code")).agg(
        F.count("*").alias("tickers"), *[F.count_if(c).alias(c) for c in BREADTH[1:]])
    # The market's counts come from the industries' few rows, not from the bars again.
    levels = F.when(F.col("l2_code").isNull(), F.array(F.lit(WHOLE_MARKET))).otherwise(
        F.array("l2_code", F.lit(WHOLE_MARKET)))
    return (counts.withColumn("l2_code", F.explode(levels)).groupBy("tradingdate", "l2_code")
            .agg(*[F.sum(c).alias(c) for c in BREADTH]))


def industry_price_index(bars: DataFrame, ratios: DataFrame, ticker_industry: DataFrame) -> DataFrame:
    """A daily price index of each level-2 industry, 100 before its first row.

    The day's change is the mean of the members' changes since their previous bars,
    weighted by their market caps on the dates of those bars (``ratios``: ticker,
    tradingdate, market_cap).  A company without such a cap is no member that day, so
    one that joins or leaves doesn't move the index by its size.
    """
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    moves = bars.select(
        "ticker", "tradingdate", F.lag("tradingdate").over(w).alias("previous"),
        (F.col("close") / F.lag("close").over(w) - 1.0).alias("change")).where("previous IS NOT NULL")
    caps = ratios.where("market_cap > 0").select(
        "ticker", F.col("tradingdate").alias("previous"), "market_cap")
    members = moves.join(caps, ["ticker", "previous"]).join(
        ticker_industry.where("l2_code <> ''").select("ticker", "l2_code"), "ticker")
    daily = members.groupBy("l2_code", "tradingdate").agg(
        F.count("*").alias("members"),
        (F.sum(F.col("change") * F.col("market_cap")) / F.sum("market_cap")).alias("change"))
    # An industry has one row a day here, so its history is bounded by the calendar.
    so_far = Window.partitionBy("l2_code").orderBy("tradingdate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_value", 100.0 * F.product(1.0 + F.col("change")).over(so_far))
