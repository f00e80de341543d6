"""Monitoring of the raw feeds: defect counts, re-deliveries, transfers,
silent tickers and restated statements.

All of these are aggregates over the raw rows; exact repeats are removed with
a map-side-combined hash aggregate before anything is counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker
from equitylens.operators.series import up_to
from equitylens.sources.conform import STATEMENT_KEY

PRICE_CHECKS = (
    "rows", "repeated", "superseded", "null_close", "nonpositive_close",
    "negative_volume", "high_below_low", "untidy_ticker", "late",
)


def _midnight_utc_after(date_col: str, days: int) -> F.Column:
    """00:00 UTC ``days`` after a DATE, as an instant independent of the
    session time zone."""
    return F.timestamp_seconds((F.unix_date(F.col(date_col)) + days).cast("long") * 86400)


def price_feed_quality(prices: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Counts of each kind of defect in the raw price deliveries.

    Rows equal in ticker, date and delivery time are copies, so distinct rows
    are distinct (ticker, tradingdate, updated_at).  ``superseded`` counts
    distinct rows that are not their key's latest delivery.  Every check
    appears, with 0 when none.
    """
    key = ["ticker", "tradingdate", "updated_at"]
    distinct = prices.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("closeprice").alias("closeprice"), F.first("volume").alias("volume"),
        F.first("highestprice").alias("high"), F.first("lowestprice").alias("low"),
    )
    per_day = distinct.groupBy("ticker", "tradingdate").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("closeprice").isNull(), 1)).alias("null_close"),
        F.count(F.when(F.col("closeprice") <= 0, 1)).alias("nonpositive_close"),
        F.count(F.when(F.col("volume") < 0, 1)).alias("negative_volume"),
        F.count(F.when(F.col("high") < F.col("low"), 1)).alias("high_below_low"),
        F.count(F.when(F.col("ticker") != normalize_ticker("ticker"), 1)).alias("untidy_ticker"),
        F.count(F.when(F.col("updated_at") >= _midnight_utc_after("tradingdate", late_after_days),
                       1)).alias("late"),
    )
    totals = per_day.agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated"),
        (F.sum("versions") - F.count(F.lit(1))).alias("superseded"),
        *[F.sum(c).alias(c) for c in PRICE_CHECKS[3:]],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long")
                 .alias("row_count"))
        for c in PRICE_CHECKS
    ])
    return totals.select(F.explode(pairs).alias("c")).select("c.check", "c.row_count")


def duplicate_deliveries(prices: DataFrame) -> DataFrame:
    """Every (ticker, tradingdate) delivered more than once with different
    content: how many distinct deliveries, the first and last delivery time and
    close, and whether the close changed (NULL against a number counts as a
    change, two NULLs as equal)."""
    distinct = prices.groupBy("ticker", "tradingdate", "updated_at").agg(
        F.first("closeprice").alias("closeprice"))
    per_day = distinct.groupBy("ticker", "tradingdate").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.min_by("closeprice", "updated_at").alias("first_close"),
        F.max_by("closeprice", "updated_at").alias("last_close"),
    ).where(F.col("deliveries") >= 2)
    return per_day.select(
        "ticker", "tradingdate", "deliveries", "first_update", "last_update",
        "first_close", "last_close",
        (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("changed"),
    )


def exchange_transfers(feeds: dict[str, DataFrame]) -> DataFrame:
    """Tickers quoted on more than one exchange feed, with the date range,
    quote days and days overlapping another feed on each exchange."""
    parts = [df.select("ticker", "tradingdate", F.lit(ex).alias("exchange"))
             for ex, df in feeds.items()]
    quotes = parts[0]
    for p in parts[1:]:
        quotes = quotes.unionByName(p)
    # At most one row per feed for each (ticker, day).
    days = quotes.groupBy("ticker", "tradingdate").agg(
        F.collect_set("exchange").alias("exchanges"))
    per_feed = days.select(
        "ticker", "tradingdate", F.explode("exchanges").alias("exchange"),
        (F.size("exchanges") > 1).alias("overlap"),
    ).groupBy("ticker", "exchange").agg(
        F.min("tradingdate").alias("first_date"),
        F.max("tradingdate").alias("last_date"),
        F.count(F.lit(1)).alias("quote_days"),
        F.count(F.when(F.col("overlap"), 1)).alias("overlap_days"),
    )
    feeds_per_ticker = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return (per_feed.withColumn("_feeds", feeds_per_ticker).where(F.col("_feeds") >= 2)
            .select("ticker", "exchange", "first_date", "last_date", "quote_days",
                    "overlap_days"))


def stale_tickers(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickers with history but no bar on ``as_of``: their last date, calendar
    days of silence, and sessions missed (dates after the last bar, through
    ``as_of``, on which any ticker traded)."""
    hist = up_to(bars, as_of)
    last = hist.groupBy("ticker").agg(F.max("tradingdate").alias("last_date"))
    # Trading sessions: bounded by the calendar, not by the number of tickers.
    sessions = hist.select("tradingdate").distinct()
    later = Window.orderBy(F.col("tradingdate").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    missed = sessions.select(
        F.col("tradingdate").alias("last_date"),
        F.coalesce(F.count(F.lit(1)).over(later), F.lit(0)).cast("long").alias("missed_sessions"),
    )
    return (last.where(F.col("last_date") < F.lit(as_of))
            .join(missed, "last_date", "left")
            .select("ticker", "last_date",
                    F.datediff(F.lit(as_of), F.col("last_date")).alias("days_stale"),
                    "missed_sessions"))


def statement_restatements(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Statement keys (any period) carrying more than one version, and how
    many of them are active.  Rows equal in key and status are copies, so a
    version is a distinct (key, status)."""
    def versions(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*STATEMENT_KEY, "status").dropDuplicates()
        return (rows.groupBy(*STATEMENT_KEY).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("status") == 1, 1)).alias("active_versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(name).alias("statement"), *STATEMENT_KEY, "versions",
                    "active_versions"))
    return versions(income, "income").unionByName(versions(balance, "balance"))


def bar_quote_reconciliation(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Days on which clean bars and exchange quotes don't agree, one row a finding.

    ``issue`` is the first that applies: ``no_quote`` or ``no_bar`` for a day that only
    one side has, ``close`` for closes more than 0.005 apart and ``volume`` for unequal
    volumes, or a value that just one side has.  A bar is compared with the quote of
    each exchange.  UPCOM closes aren't adjusted, so they are shown but not compared.
    """
    left = bars.select("ticker", "tradingdate", F.col("close").alias("bar_close"),
                       F.col("volume").alias("bar_volume"), F.lit(True).alias("_bar"))
    right = quotes.select("ticker", "tradingdate", "exchange", F.col("close").alias("quote_close"),
                          F.col("volume").alias("quote_volume"))
    both = left.join(right, ["ticker", "tradingdate"], "full")
    close, quoted = F.col("bar_close"), F.col("quote_close")
    apart = (close.isNull() != quoted.isNull()) | F.coalesce(F.abs(close - quoted) > 0.005, F.lit(False))
    issue = (F.when(F.col("exchange").isNull(), "no_quote").when(F.col("_bar").isNull(), "no_bar")
             .when((F.col("exchange") != "UPCOM") & apart, "close")
             .when(~F.col("bar_volume").eqNullSafe(F.col("quote_volume")), "volume"))
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "ticker", "tradingdate", "exchange", "issue", "bar_close", "quote_close",
        "bar_volume", "quote_volume")
