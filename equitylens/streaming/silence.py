"""Alerts for tickers that fall silent, raised while price deliveries arrive.

Time is the newest trading date that any ticker has had, so a silence shows as soon as
the rest of the market has moved on.  Deliveries may arrive for any past date, and a
watermark would drop them; so the stream has no timers.  It keeps each ticker's spells
of activity instead, one row a spell, which late rows extend, join or split off.

    <table>/spells/batch=<id>/   all tickers' spells after the batch
    <table>/alerts/batch=<id>/   alerts that the batch raised

A batch builds on the spells of the one before it and writes folders of its own.  A
batch that a restarted stream repeats rewrites them with the same rows, so no alert is
raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker
from equitylens.sources.tables import stream_table
from equitylens.streaming.deliveries import BATCH, delete_folder, run_batches

SPELLS = "ticker string, started date, ended date"
ALERTS = "ticker string, last_date date, resumed_on date, days_silent int"
#: Calendar days without a delivery that are no silence yet.
LONGEST_PAUSE = 14


def joined_spells(spells: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Spells of activity with those joined that lie at most ``pause`` days apart."""
    w = Window.partitionBy("ticker").orderBy("started", "ended")
    before = F.max("ended").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("started", before) > pause, F.lit(True))
    numbered = spells.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(w))
    return numbered.groupBy("ticker", "spell").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended")).drop("spell")


def silences(spells: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Silences between the spells, and those that last at the newest date of all."""
    newest = spells.agg(F.max("ended").alias("newest"))
    resumed = F.lead("started").over(Window.partitionBy("ticker").orderBy("started"))
    ends = spells.select("ticker", F.col("ended").alias("last_date"), resumed.alias("resumed_on"))
    days = F.datediff(F.coalesce("resumed_on", "newest"), "last_date")
    return ends.crossJoin(newest).withColumn("days_silent", days).where(
        F.col("days_silent") > pause).select("ticker", "last_date", "resumed_on", "days_silent")


def silent_ticker_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, pause: int = LONGEST_PAUSE) -> None:
    """Process every delivery available in ``source``, raising alerts, then stop.

    An alert names a silence by its ticker and last date.  A late row that moves the
    last date makes another silence of it, which has its own alert.
    """
    seen = stream_table(spark, source, "stock_prices", files_per_batch).select(
        normalize_ticker("ticker").alias("ticker"), F.col("tradingdate").alias("started"),
        F.col("tradingdate").alias("ended"))

    made = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spells = batch.distinct()
        if batch_id:
            spells = spells.unionByName(session.read.schema(SPELLS).parquet(f"{table}/spells/{BATCH}={batch_id - 1}"))
        own = f"{table}/spells/{BATCH}={batch_id}"
        joined_spells(spells, pause).write.mode("overwrite").parquet(own)
        alerts = silences(session.read.schema(SPELLS).parquet(own), pause)
        if batch_id:
            earlier = read_alerts(session, table).where(F.col(BATCH) < batch_id)
            alerts = alerts.join(earlier.select("ticker", "last_date"), ["ticker", "last_date"], "left_anti")
        alerts.write.mode("overwrite").parquet(f"{table}/alerts/{BATCH}={batch_id}")
        # The batch before may still be built on, should this one be repeated.
        made.append(own)
        if len(made) > 2:
            delete_folder(session, made.pop(0))

    run_batches(seen, checkpoint, handle, mode="append")


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Every alert as it was raised, with its batch."""
    return spark.read.schema(f"{ALERTS}, {BATCH} long").parquet(f"{table}/alerts")


def read_silences(spark: SparkSession, table: str, pause: int = LONGEST_PAUSE) -> DataFrame:
    """All silences as they are known now."""
    spells = spark.read.schema(f"{SPELLS}, {BATCH} long").parquet(f"{table}/spells")
    newest = max(int(x.rsplit(f"{BATCH}=", 1)[1].split("/")[0]) for x in spells.inputFiles())
    return silences(spells.where(F.col(BATCH) == newest).drop(BATCH), pause)
