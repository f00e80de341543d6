"""A streamed bars table kept by month, whose many small files are merged while
deliveries still arrive and readers read.

Rows lie in folders that are never changed once written::

    <table>/rows/<folder>/month=2024-12-01/part-...parquet
    <table>/current/version=12/part-...parquet

``current`` lists, in a single file for each version of the table, which folders
hold each month.  Such a file appears at once or not at all, so readers, who take
the newest version, find each month wholly as before a change or wholly as after
it.  A stop at any point leaves at most folders that no version lists.

Each row carries the batch that brought it, and a reader takes the newest one for
each (ticker, tradingdate).  One stream at a time writes to a table; the table
belongs to that stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker
from equitylens.sources.conform import BAR_COLUMNS, latest_deliveries, rejection_reason
from equitylens.sources.tables import stream_table
from equitylens.streaming.deliveries import BATCH, KEY, delete_folder, run_batches

BARS = ("ticker string, tradingdate date, open double, high double, low double, close double, "
        f"volume long, updated_at timestamp, {BATCH} long, month date")
ENTRIES = "month date, folder string, files long, n_rows long, batch long"

#: Rows that a merged file holds, about.
ROWS_PER_FILE = 5_000_000
#: Tasks, and so files, that write a month of one batch, at most.
TASKS_PER_MONTH = 2


def newest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest complete version; 0 for a table without any."""
    try:
        files = spark.read.schema(ENTRIES).parquet(f"{table}/current").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return max((int(x.rsplit("version=", 1)[1].split("/")[0]) for x in files), default=0)


def entries(spark: SparkSession, table: str, version: int | None = None) -> list:
    """Folders of each month in a version (default: the newest), with their files,
    rows and the last batch that the version includes."""
    version = newest_version(spark, table) if version is None else version
    if not version:
        return []
    return spark.read.schema(ENTRIES).parquet(f"{table}/current/version={version}").collect()


def stored_rows(spark: SparkSession, table: str, listed: list) -> DataFrame:
    """Newest row of each (ticker, tradingdate) in the listed months' folders."""
    if not listed:
        return spark.createDataFrame([], BARS)
    paths = [f"{table}/rows/{x['folder']}/month={x['month']}" for x in listed]
    # Every folder has its own base, so the month is taken from the rows' dates.
    rows = spark.read.schema(BARS.rsplit(", ", 1)[0]).parquet(*paths)
    values = [c for c in rows.columns if c not in KEY]
    newest = rows.groupBy(*KEY).agg(*[F.max_by(c, BATCH).alias(c) for c in values])
    return newest.withColumn("month", F.trunc("tradingdate", "month"))


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """Usable bars of the table's newest version.  The frame keeps reading that
    version's files, whatever is merged meanwhile."""
    return stored_rows(spark, table, entries(spark, table)).where(
        rejection_reason().isNull()).select(*BAR_COLUMNS)


@dataclass
class Writer:
    """Adds batches to the table and merges its months.

    Replaced folders stay for readers that are under way: for ``keep`` after their
    replacement.  Then ``remove_replaced`` deletes those that this writer made.
    Folders of earlier runs are never deleted; ``unlisted`` names them.
    """

    spark: SparkSession
    table: str
    keep: dt.timedelta = dt.timedelta(days=1)
    made: set[str] = field(default_factory=set)
    replaced: dict[str, float] = field(default_factory=dict)

    def _write(self, rows: DataFrame, name: str) -> dict:
        """Write rows by month into a new folder; (files, rows) of each month."""
        folder = f"{name}-{uuid.uuid4().hex}"
        self.made.add(folder)
        path = f"{self.table}/rows/{folder}"
        rows.write.partitionBy("month").parquet(path)
        written = self.spark.read.schema(BARS).parquet(path)
        counted = written.groupBy("month", F.col("_metadata.file_path").alias("file")).count()
        months = counted.groupBy("month").agg(F.count("*").alias("files"), F.sum("count").alias("n"))
        return {x["month"]: (folder, x["files"], x["n"]) for x in months.collect()}

    def _commit(self, version: int, listed: list[tuple]) -> None:
        """Make ``listed`` the table's next version, by one new file."""
        frame = self.spark.createDataFrame(listed, ENTRIES).coalesce(1)
        # Overwrites what a stopped commit of the same version may have left.
        frame.write.mode("overwrite").parquet(f"{self.table}/current/version={version}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of bars.  One that the table has already isn't added, so
        a batch that a restarted stream repeats counts once."""
        version = newest_version(self.spark, self.table)
        listed = entries(self.spark, self.table, version)
        if any(x["batch"] >= batch_id for x in listed):
            # The stream's state only moves on if the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        rows = batch.select(*BAR_COLUMNS, F.lit(batch_id).cast("long").alias(BATCH),
                            F.trunc("tradingdate", "month").alias("month"))
        # A few tasks a month, so that neither files nor one task's rows pile up.
        rows = rows.repartition("month", F.pmod(F.hash("ticker"), F.lit(TASKS_PER_MONTH)))
        new = self._write(rows, f"batch-{batch_id}")
        if new:
            self._commit(version + 1, [(x["month"], x["folder"], x["files"], x["n_rows"], batch_id) for x in listed]
                         + [(month, *about, batch_id) for month, about in new.items()])

    def merge(self) -> int:
        """Rewrite each month that has several files and could do with fewer; the
        number of months merged."""
        version = newest_version(self.spark, self.table)
        listed = entries(self.spark, self.table, version)
        held, wanted = {}, {}
        for x in listed:
            files, rows = held.get(x["month"], (0, 0))
            held[x["month"]] = files + x["files"], rows + x["n_rows"]
        for month, (files, rows) in held.items():
            if files > max(1, -(-rows // ROWS_PER_FILE)):
                wanted[month] = max(1, -(-rows // ROWS_PER_FILE))
        if not wanted:
            return 0
        old = [x for x in listed if x["month"] in wanted]
        parts = F.create_map(*(F.lit(x) for pair in wanted.items() for x in pair))[F.col("month")]
        rows = stored_rows(self.spark, self.table, old).withColumn("_part", F.pmod(F.hash("ticker"), parts))
        # One task for each file, dealt evenly over the tasks.
        files = sum(wanted.values())
        rows = rows.repartition(files, "month", "_part").drop("_part")
        new = self._write(rows.sortWithinPartitions("month", *KEY), "merged")
        batch = max(x["batch"] for x in listed)
        kept = [tuple(x) for x in listed if x["month"] not in wanted]
        self._commit(version + 1, kept + [(month, *about, batch) for month, about in new.items()])
        still = {x[1] for x in kept}
        self.replaced |= {x["folder"]: time.time() for x in old if x["folder"] not in still}
        return len(wanted)

    def remove_replaced(self) -> list[str]:
        """Delete this writer's own folders that were replaced at least ``keep`` ago."""
        before = time.time() - self.keep.total_seconds()
        gone = [x for x, at in self.replaced.items() if at <= before and x in self.made]
        for folder in gone:
            delete_folder(self.spark, f"{self.table}/rows/{folder}")
            del self.replaced[folder]
        return gone


def unlisted(spark: SparkSession, table: str) -> list[str]:
    """Folders that the newest version doesn't list: replaced ones and what a stopped
    run left.  They can be deleted once no reader and no stream is at work."""
    files = spark.read.schema(BARS).parquet(f"{table}/rows/*/month=*").inputFiles()
    found = {x.rsplit("/", 3)[1] for x in files}
    return sorted(found - {x["folder"] for x in entries(spark, table)})


def monthly_bars_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None, merge_every: int = 10,
                        keep: dt.timedelta = dt.timedelta(days=1)) -> Writer:
    """Process every delivery available in ``source`` into the table, merging its
    months after every ``merge_every`` batches and at the end, then stop.
    Deliveries that arrive during a merge are in the next batch."""
    prices = stream_table(spark, source, "stock_prices", files_per_batch)
    updates = latest_deliveries(prices, ticker=normalize_ticker("ticker")).select(*BAR_COLUMNS)
    writer = Writer(spark, table.rstrip("/"), keep)

    def handle(batch: DataFrame, batch_id: int) -> None:
        writer.add(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            writer.merge()
            writer.remove_replaced()

    run_batches(updates, checkpoint, handle)
    writer.merge()
    writer.remove_replaced()
    return writer
