"""Keeping bar, indicator and quote tables current from streamed deliveries.

Deliveries arrive as Parquet files in a landing folder, in any order and any
batching.  Each job is a Structured Streaming query whose progress lives in
its checkpoint folder, so a stopped job resumes where it left off and a
replayed micro-batch changes nothing.

* ``price_bars_upsert_stream``: a streaming aggregation keeps the latest
  delivery of every (ticker, tradingdate) in the state store (update mode), so
  a late-arriving older delivery never wins.  Rejected deliveries stay in the
  table and are read out separately.
* ``stock_indicator_stream``: the same upsert of bars, then the smoothed
  closes and RSI of every touched ticker are recomputed from its earliest
  changed bar onwards (from a running sum of the earlier closes and the 14
  bars before, never re-sorting the whole history).
* ``quote_feed_stream``: the three exchange feeds as streams, tagged and
  de-duplicated per (ticker, tradingdate, exchange) in the state store, and
  appended through the exactly-once file sink.

Upserts never replace stored rows.  Each micro-batch writes the new versions of
its keys to a folder of its own, ``batch=<id>``, and readers take the version
of the highest batch.  A job that dies while writing leaves earlier batches
untouched; on restart Spark repeats that batch, which rewrites its folder
alone.  So a table belongs to one checkpoint: keep or drop them together.

A source is one Parquet file or a folder of them, as for batch reads.

The state holds one entry per (ticker, tradingdate) or quote key, as many as
the table has rows, because a delivery may arrive for any past day and no
watermark can drop keys.  Large deployments should set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider,
which keeps that state on local disk instead of the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker
from equitylens.operators.indicators import blend, rsi
from equitylens.operators.series import newest_rows
from equitylens.plans.stock import EMA_COLUMNS
from equitylens.settings import EMA_PERIODS
from equitylens.sources.conform import (
    BAR_COLUMNS,
    EXCHANGE_PRICE_COLUMNS,
    FEED_TABLES,
    latest_deliveries,
    rejection_reason,
)
from equitylens.sources.tables import stream_table

BATCH = "batch"
KEY = ["ticker", "tradingdate"]


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's new row versions to its own folder; read them back."""
    own = f"{path}/{BATCH}={batch_id}"
    rows.write.mode("overwrite").parquet(own)
    return rows.sparkSession.read.schema(rows.schema).parquet(own)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every (ticker, tradingdate), by a hash aggregate."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in (*KEY, BATCH)]
    return versions.groupBy(*KEY).agg(*[F.max_by(c, BATCH).alias(c) for c in values])


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Usable bars of a streamed bars table."""
    return read_current(spark, path).where(rejection_reason().isNull()).select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected winning deliveries of a streamed bars table, with the reason."""
    return (read_current(spark, path).select(*BAR_COLUMNS, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run_batches(updates: DataFrame, checkpoint: str,
                handler: Callable[[DataFrame, int], None], mode: str = "update") -> None:
    query = (updates.writeStream.outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def price_bars_upsert_stream(spark: SparkSession, source: str, bars_path: str,
                             checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every delivery available in ``source`` into the bars table at
    ``bars_path`` (tickers normalised), then stop.  Rerunning with the same
    checkpoint resumes after the last committed batch."""
    prices = stream_table(spark, source, "stock_prices", files_per_batch)
    updates = latest_deliveries(prices, ticker=normalize_ticker("ticker")).select(*BAR_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, bars_path, batch_id)

    run_batches(updates, checkpoint, merge)


def indicators_since(bars: DataFrame, since: DataFrame, rsi_rows: int = 14) -> DataFrame:
    """Smoothed closes and RSI of every bar dated on or after each ticker's
    ``_since`` date, without sorting the ticker's whole history.

    The mean of all earlier closes starts from a sum and count over the bars
    before ``_since`` (a scan and a map-side-combined aggregate); RSI needs the
    ``rsi_rows`` bars before ``_since``, taken with a window limit.  Windows
    then run only over those bars and the changed ones.
    """
    touched = bars.join(since, "ticker", "inner")
    before = touched.where(F.col("tradingdate") < F.col("_since"))
    base = before.groupBy("ticker").agg(F.sum("close").alias("_s0"),
                                        F.count("close").alias("_c0"))
    tail = newest_rows(before, ["ticker"], ["tradingdate"], rsi_rows, rn="_k").drop("_k")
    rows = (tail.withColumn("_new", F.lit(False))
            .unionByName(touched.where(F.col("tradingdate") >= F.col("_since"))
                         .withColumn("_new", F.lit(True))))
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    new_close = F.when(F.col("_new"), F.col("close"))
    staged = rows.join(base, "ticker", "left").select(
        "ticker", "tradingdate", "close", "_new",
        F.try_divide(F.coalesce(F.col("_s0"), F.lit(0.0))
                     + F.coalesce(F.sum(new_close).over(earlier), F.lit(0.0)),
                     (F.coalesce(F.col("_c0"), F.lit(0))
                      + F.coalesce(F.count(new_close).over(earlier), F.lit(0))).cast("double")
                     ).alias("_mean"),
    )
    with_rsi = rsi(staged)
    return with_rsi.where(F.col("_new")).select(
        "ticker", "tradingdate", F.col("close").alias("closeprice"),
        *[blend(F.col("close"), F.col("_mean"), n).alias(f"ema_{n}") for n in EMA_PERIODS],
        "rsi",
    )


def stock_indicator_stream(spark: SparkSession, source: str, bars_path: str,
                           indicators_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Keep smoothed closes and RSI of every bar current as deliveries arrive,
    including late and corrected bars (tickers as stored, nothing rejected)."""
    prices = stream_table(spark, source, "stock_prices", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = write_batch(batch, bars_path, batch_id)
        since = changed.groupBy("ticker").agg(F.min("tradingdate").alias("_since"))
        bars = read_current(batch.sparkSession, bars_path).select(*KEY, "close")
        write_batch(indicators_since(bars, since), indicators_path, batch_id)

    run_batches(latest_deliveries(prices).select(*BAR_COLUMNS), checkpoint, merge)


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path).select(*KEY, "closeprice", *EMA_COLUMNS, "rsi")


QUOTE_COLUMNS = ("ticker", "tradingdate", "exchange", "open", "high", "low", "close", "volume")


def active_quotes(spark: SparkSession, sources: dict[str, str],
                  files_per_batch: int | None = None) -> DataFrame:
    """The exchange feeds (exchange: source) as one tagged stream of active quotes,
    repeats included."""
    parts = []
    for exchange, source in sources.items():
        quotes = stream_table(spark, source, FEED_TABLES[exchange], files_per_batch)
        o, h, lo, c = EXCHANGE_PRICE_COLUMNS[exchange]
        parts.append(quotes.where(F.col("status") == 1).select(
            "ticker", "tradingdate", F.lit(exchange).alias("exchange"),
            F.col(o).alias("open"), F.col(h).alias("high"), F.col(lo).alias("low"),
            F.col(c).alias("close"), F.col("totalmatchvolume").alias("volume")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quote_stream(spark: SparkSession, sources: dict[str, str],
                 files_per_batch: int | None = None) -> DataFrame:
    """Active quotes of the exchange feeds, exact repeats within a feed dropped by
    the state store."""
    quotes = active_quotes(spark, sources, files_per_batch)
    return quotes.dropDuplicates(["ticker", "tradingdate", "exchange"])


def quote_feed_stream(spark: SparkSession, sources: dict[str, str],
                      table_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Append the consolidated quotes to ``table_path`` through the file
    sink, whose commit log makes every batch land exactly once."""
    query = (quote_stream(spark, sources, files_per_batch).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", table_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
