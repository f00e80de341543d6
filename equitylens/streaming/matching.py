"""Matching exchange quotes with price deliveries while both arrive.

A delivery belongs to a quote of the same ticker and trading date if it comes within two
days, counted from the start of that date in UTC.  Each micro-batch joins its rows with
those that still wait, until the trading date lies ``WAIT_DAYS`` behind the newest one of
both streams.  Then a quote without a delivery is reported and its date forgotten.

Waiting rows lie beside the matches, in a folder that readers of the table skip.  They are
those of the last ``WAIT_DAYS`` only, so a first load of years of rows is one plain join.
As with the other streamed tables, a repeated batch rewrites its own folders alone, and a
table belongs to one checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker
from equitylens.operators.snapshots import utc_day
from equitylens.sources.tables import stream_table
from equitylens.streaming.deliveries import BATCH, active_quotes, delete_folder, run_batches, write_batch

MATCHES = ("ticker string, tradingdate date, exchange string, updated_at timestamp, "
           "quote_close double, delivered_close double")
#: Rows that wait: quotes, and deliveries (without an exchange).
WAITING = "ticker string, tradingdate date, exchange string, updated_at timestamp, close double"
#: Days after a trading date's start within which its price has to be delivered.
LIMIT_DAYS = 2
#: Trading dates up to so many days older than the newest still find their match.
WAIT_DAYS = 30


def _waiting(table: str) -> str:
    return f"{table}/_waiting"


def _first_day(rows: DataFrame) -> dt.date | None:
    """The oldest trading date that still waits, given the newest ``rows`` of both
    streams; None (all wait) while one of them has none."""
    quoted = F.col("exchange").isNotNull()
    newest = rows.agg(F.max(F.when(quoted, F.col("tradingdate"))), F.max(F.when(~quoted, F.col("tradingdate")))).first()
    return None if None in newest else min(newest) - dt.timedelta(WAIT_DAYS)


def _matched(rows: DataFrame, first: dt.date | None) -> DataFrame:
    """Pairs of quotes and deliveries that aren't both ``old``, and the quotes dated before
    ``first`` that have none.  Copies count once."""
    day = ["ticker", "tradingdate"]
    # The join and both aggregates share one partitioning.
    quotes = rows.where("exchange IS NOT NULL").repartition(*day).groupBy(*day, "exchange").agg(
        F.max("close").alias("quote_close"), F.max("old").alias("old_quote"))
    prices = rows.where("exchange IS NULL").repartition(*day).groupBy(*day, "updated_at").agg(
        F.max("close").alias("delivered_close"), F.max("old").alias("old_price"))
    settled = F.lit(False) if first is None else F.col("tradingdate") < F.lit(first)
    new = F.when(F.col("updated_at").isNull(), settled).otherwise(~(F.col("old_quote") & F.col("old_price")))
    return quotes.join(prices, day, "left").where(new).select(
        *day, "exchange", "updated_at", "quote_close", "delivered_close")


def quote_delivery_match_stream(spark: SparkSession, prices: str, quotes: dict[str, str], table: str,
                                checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append matches and unmatched quotes to ``table`` for all that is available in
    ``prices`` and ``quotes`` (exchange: source), then stop."""
    in_time = (utc_day("updated_at") - F.unix_date("tradingdate")).between(0, LIMIT_DAYS - 1)
    deliveries = stream_table(spark, prices, "stock_prices", files_per_batch).where(in_time).select(
        normalize_ticker("ticker").alias("ticker"), "tradingdate", F.lit(None).cast("string").alias("exchange"),
        "updated_at", F.col("closeprice").alias("close"))
    arriving = active_quotes(spark, quotes, files_per_batch).select(
        "ticker", "tradingdate", "exchange", F.lit(None).cast("timestamp").alias("updated_at"), "close")
    own = set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("old", F.lit(False))
        if batch_id:
            kept = batch.sparkSession.read.schema(WAITING).parquet(f"{_waiting(table)}/{BATCH}={batch_id - 1}")
            first = _first_day(kept)
            if first is not None:
                rows = rows.where(F.col("tradingdate") >= F.lit(first))
            rows = rows.unionByName(kept.withColumn("old", F.lit(True)))
        first = _first_day(rows)
        write_batch(_matched(rows, first), table, batch_id)
        waits = rows.drop("old") if first is None else rows.drop("old").where(F.col("tradingdate") >= F.lit(first))
        write_batch(waits.dropDuplicates(["ticker", "tradingdate", "exchange", "updated_at"]), _waiting(table), batch_id)
        own.add(batch_id)
        # A restart repeats this batch at most, which starts from the one before.
        if batch_id - 2 in own:
            delete_folder(batch.sparkSession, f"{_waiting(table)}/{BATCH}={batch_id - 2}")

    run_batches(deliveries.unionByName(arriving), checkpoint, merge, "append")


def read_matches(spark: SparkSession, table: str, quotes: DataFrame) -> DataFrame:
    """The matches so far, and the quotes that still wait for theirs with no delivery.

    ``quotes`` are the consolidated exchange quotes, of which only the dates that the
    stream still waits for are read.
    """
    found = spark.read.schema(MATCHES).parquet(table).drop(BATCH)
    first = _first_day(spark.read.schema(WAITING).parquet(f"{_waiting(table)}/{BATCH}=*"))
    key = ["ticker", "tradingdate", "exchange"]
    recent = F.lit(True) if first is None else F.col("tradingdate") >= F.lit(first)
    waiting = quotes.where(recent).join(found.where(recent).select(*key), key, "left_anti")
    return found.unionByName(waiting.select(
        *key, F.lit(None).cast("timestamp").alias("updated_at"), F.col("close").alias("quote_close"),
        F.lit(None).cast("double").alias("delivered_close")))
