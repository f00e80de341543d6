"""What the running deliveries of prices tell beyond the final daily bar: bars within
a day, and published figures that later deliveries changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker


def utc_day(time: str) -> Column:
    """Days from 1970-01-01 to a time, in UTC whatever the session's time zone."""
    return F.expr(f"CAST(unix_micros({time}) DIV 86400000000 AS INT)")


def intraday_bars(prices: DataFrame, minutes: int = 15) -> DataFrame:
    """Bars of ``minutes`` from the snapshots that arrive during a trading day.

    A snapshot holds the latest price and all volume since the opening, so a bar's
    volume is what its last snapshot adds to the last one of the bar before.  Snapshots
    of one bar are combined before the shuffle, whatever their number.
    """
    width = minutes * 60_000_000
    snapshots = prices.where(
        (utc_day("updated_at") == F.unix_date("tradingdate")) & (F.col("closeprice") > 0) & (F.col("volume") >= 0)
    ).select(
        normalize_ticker("ticker").alias("ticker"), "tradingdate", "updated_at", "closeprice", "volume",
        F.expr(f"timestamp_micros(unix_micros(updated_at) DIV {width} * {width})").alias("bar_start"))
    bars = snapshots.groupBy("ticker", "tradingdate", "bar_start").agg(
        F.min_by("closeprice", "updated_at").alias("open"), F.max("closeprice").alias("high"),
        F.min("closeprice").alias("low"), F.max_by("closeprice", "updated_at").alias("close"),
        F.max_by("volume", "updated_at").alias("traded"))
    earlier = F.lag("traded", 1, 0).over(Window.partitionBy("ticker", "tradingdate").orderBy("bar_start"))
    return bars.select("ticker", "bar_start", "open", "high", "low", "close",
                       (F.col("traded") - earlier).alias("volume"))


#: Bars that the compared figures reach back: mean close and total volume.
MEAN_BARS, VOLUME_BARS = 50, 20
FIGURES = ("closeprice", "average_price_50d", "total_volume_20d")


def _reach(prices: DataFrame, first: dt.date, arrived: Column) -> DataFrame:
    """For each ticker the month from which on its bars count: that of the oldest of the
    newest ``MEAN_BARS`` bars dated before ``first`` and known by then.

    Days are counted as the bits of one number a month, so rows are combined before
    the shuffle and no history is sorted.
    """
    known = (F.col("tradingdate") < F.lit(first)) & (arrived <= F.lit(first))
    months = prices.groupBy("ticker", F.trunc("tradingdate", "month").alias("month")).agg(
        F.bit_count(F.bit_or(F.when(known, F.expr("shiftleft(1, day(tradingdate) - 1)")))).alias("bars"))
    newer = F.sum("bars").over(Window.partitionBy("ticker").orderBy(F.desc("month")))
    return months.select("ticker", "month", newer.alias("newer")).groupBy("ticker").agg(
        F.coalesce(F.max(F.when(F.col("newer") >= MEAN_BARS, F.col("month"))), F.min("month")).alias("reach"))


def _figures(bars: str) -> Column:
    """Newest close, mean close and total volume of an array of bars, newest first."""
    def total(values: str, zero: str) -> str:
        return f"aggregate({values}, {zero}, (total, x) -> total + x)"

    closes = f"filter(transform(slice({bars}, 1, {MEAN_BARS}), x -> x.closeprice), x -> x IS NOT NULL)"
    volumes = f"filter(transform(slice({bars}, 1, {VOLUME_BARS}), x -> x.volume), x -> x IS NOT NULL)"
    return F.expr(f"""struct(
        get({bars}, 0).closeprice AS closeprice,
        try_divide({total(closes, "0D")}, size({closes})) AS average_price_50d,
        IF(size({volumes}) > 0, {total(volumes, "0L")}, NULL) AS total_volume_20d)""")


def restated_snapshots(prices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trailing figures of the dates in a range that deliveries after the date changed.

    One row for each date and ticker (as stored) whose newest close, mean close or
    total volume, as that evening's run saw them (``_then``), differ from those of all
    deliveries (``_now``).

    Only bars that a figure of the range may reach are read in full.  They are reduced
    to one version for each day of the range on which they changed, and a ticker's
    versions then form one array, from which each date takes its two views.
    """
    first, last = F.lit(start), F.lit(end)
    prices = prices.where(F.col("tradingdate") <= last)
    # What arrives after the range is seen by none of its evenings.
    arrived = F.least(F.greatest(F.date_from_unix_date(utc_day("updated_at")), "tradingdate", first), F.date_add(last, 1))
    dates = prices.where(F.col("tradingdate") >= first).select(F.col("tradingdate").alias("snapshot_date")).distinct()
    # One row a ticker, so the history is neither shuffled nor sorted for it.
    reach = F.broadcast(_reach(prices, start, arrived))
    versions = prices.join(reach, "ticker").where(F.col("tradingdate") >= F.col("reach")).groupBy(
        "ticker", "tradingdate", arrived.alias("since")).agg(
        *[F.max_by(c, "updated_at").alias(c) for c in ("closeprice", "volume")])
    following = F.lead("since").over(Window.partitionBy("ticker", "tradingdate").orderBy("since"))
    bars = versions.repartition("ticker").withColumn("until", following).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("tradingdate", "since", "until", "closeprice", "volume")), asc=False).alias("bars"))
    # A date can differ only where a bar dated by then has a version from after it.
    views = bars.crossJoin(F.broadcast(dates)).where(
        "exists(bars, x -> x.tradingdate <= snapshot_date AND x.since > snapshot_date)").select(
        "ticker", "snapshot_date",
        F.expr("filter(bars, x -> x.since <= snapshot_date AND (x.until IS NULL OR x.until > snapshot_date))").alias("then"),
        F.expr("filter(bars, x -> x.tradingdate <= snapshot_date AND x.until IS NULL)").alias("now"))
    both = views.select("ticker", "snapshot_date", _figures("then").alias("then"), _figures("now").alias("now")).select(
        "ticker", "snapshot_date", *[F.col(f"{seen}.{c}").alias(f"{c}_{seen}") for c in FIGURES for seen in ("then", "now")])
    mean_then, mean_now = F.col("average_price_50d_then"), F.col("average_price_50d_now")
    # Sums in another order differ by rounding only.
    near = F.coalesce(F.abs(mean_then - mean_now) < 1e-9 * F.abs(mean_now), F.lit(False))
    changed = (~F.col("closeprice_then").eqNullSafe(F.col("closeprice_now"))
               | ~F.col("total_volume_20d_then").eqNullSafe(F.col("total_volume_20d_now"))
               | ~(mean_then.eqNullSafe(mean_now) | near))
    return both.where(changed).select(
        F.col("snapshot_date").alias("tradingdate"), "ticker",
        *[f"{c}_{seen}" for c in FIGURES for seen in ("then", "now")])
