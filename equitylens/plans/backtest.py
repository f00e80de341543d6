"""Does the rating foretell returns?  Ratings at every month's end, each from what was
known then, against what the market did next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import band_points, letter_grade, safe_div
from equitylens.operators import fundamentals
from equitylens.operators.series import spread_over_dates
from equitylens.plans.backfill import SNAP, rating_history, stock_state_history
from equitylens.settings import MAX_LOOKBACK, checkpointed
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs

#: Days that companies take to publish a quarter, and bars until a return is taken.
PUBLISHING_DAYS, HORIZON = 45, 20


def value_history(ratios: DataFrame, dates: DataFrame, rows: int = MAX_LOOKBACK) -> DataFrame:
    """The value score of every ticker as of each date, from its newest ``rows`` ratios
    through it.

    A ratio counts from its date until ``rows`` newer ones exist, so only the snapshot
    dates are averaged over, not a frame for each ratio.
    """
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    counted = ratios.dropDuplicates(["ticker", "tradingdate"]).select(
        "ticker", "tradingdate", F.col("rtd21").alias("pe"), F.col("rtd25").alias("pb"),
        F.lead("tradingdate", rows).over(w).alias("outdated"))
    # One date a snapshot: bounded by the calendar.
    inside = (F.col("tradingdate") <= F.col(SNAP)) & (F.col("outdated").isNull() | (F.col("outdated") > F.col(SNAP)))
    stats = counted.join(F.broadcast(dates), inside).groupBy("ticker", SNAP).agg(
        *[f(c).alias(f"{c}{suffix}") for c in ("pe", "pb")
          for f, suffix in ((lambda x: F.max_by(x, "tradingdate"), ""), (F.avg, "_mean"), (F.stddev_samp, "_sd"))])
    value = (band_points("pe", "pe_mean", "pe_sd") + band_points("pb", "pb_mean", "pb_sd")) / 2.0
    return stats.select("ticker", SNAP, value.cast("double").alias("value")).withColumn("value_grade", letter_grade("value"))


def growth_history(income: DataFrame, balance: DataFrame, dates: DataFrame, start: dt.date,
                   end: dt.date, lag_days: int = PUBLISHING_DAYS) -> DataFrame:
    """The growth score of every ticker as of each date, from quarters that had ended
    ``lag_days`` before it."""
    sides = [
        spread_over_dates(fundamentals.quarter_points(rows, items, lag_days), dates, start, end)
        .drop("tradingdate", "valid_until", "yearreport", "lengthreport", "status")
        for rows, items in ((income, fundamentals.INCOME_ITEMS), (balance, fundamentals.BALANCE_ITEMS))
    ]
    return fundamentals.scored_growth(sides[0].join(sides[1], ["ticker", SNAP]), ["ticker", SNAP])


def forward_returns(bars: DataFrame, dates: DataFrame, start: dt.date, end: dt.date,
                    horizon: int = HORIZON) -> DataFrame:
    """Change from each ticker's newest close as of a date to the close of its
    ``horizon``-th bar after it; NULL unless both are above 0."""
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    rows = bars.select("ticker", "tradingdate", "close", F.lead("close", horizon).over(w).alias("later"),
                       F.date_sub(F.lead("tradingdate").over(w), 1).alias("valid_until"))
    change = F.when((F.col("close") > 0) & (F.col("later") > 0), safe_div("later", "close") - 1.0)
    return spread_over_dates(rows, dates, start, end).select("ticker", SNAP, change.alias("forward_return"))


def rating_backtest(inputs: Inputs) -> DataFrame:
    """One row per month's end and rating grade: how many tickers had it, how many have
    a later return, and their mean return.

    Every snapshot date is rated in one pass over the history.  Rows after a date
    never change its grades, and a quarter counts ``PUBLISHING_DAYS`` after its end.
    """
    bars = checkpointed(cf.bars_as_stored(inputs.stock_prices))
    month = F.trunc("tradingdate", "month")
    dates = checkpointed(bars.groupBy(month).agg(F.max("tradingdate").alias(SNAP)).select(SNAP))
    start, end = dates.agg(F.min(SNAP), F.max(SNAP)).first()
    if start is None:
        return inputs.spark.createDataFrame(
            [], "tradingdate date, rating_grade string, tickers long, returns long, mean_return double")
    ratings = rating_history(
        inputs, stock_state_history(bars, start, end, dates), dates, start, end,
        growth_history(inputs.income_statements, inputs.balance_sheets, dates, start, end),
        value_history(inputs.daily_ratios, dates))
    rated = ratings.select("ticker", F.col("tradingdate").cast("date").alias(SNAP), "dsc_rating_ranking")
    return rated.join(forward_returns(bars, dates, start, end), ["ticker", SNAP], "left").groupBy(
        F.col(SNAP).alias("tradingdate"), F.col("dsc_rating_ranking").alias("rating_grade")).agg(
        F.count(F.lit(1)).alias("tickers"), F.count("forward_return").alias("returns"),
        F.avg("forward_return").alias("mean_return"))
