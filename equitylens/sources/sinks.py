"""Writing results: whole-table overwrite and per-date snapshot replacement.

Tables are Parquet folders.  Snapshots are partitioned by ``tradingdate``;
replacing a date rewrites only that partition folder (a static partition
overwrite), so an empty result clears the date and a rerun of the same date
leaves the same slice.  A transactional table format would make the
replacement atomic; on plain Parquet a failed write is repaired by rerunning
the date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.settings import checkpointed

LEGACY_PARQUET = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def _writer(df: DataFrame, files: int | None):
    out = df.repartition(files) if files else df
    return out.write


def is_path(target: str) -> bool:
    """A folder path or URI, as opposed to a catalog table name."""
    return "/" in target or ":" in target


def overwrite_table(df: DataFrame, target: str, files: int | None = None,
                    legacy: bool = False) -> str:
    """Replace the whole table ``target``: a Parquet folder path, or a catalog
    table name.  ``files`` fixes the number of output files; by default every
    task of the last stage writes its own.  ``legacy`` writes the legacy
    Parquet layout (see ``legacy_parquet``)."""
    writer = _writer(df, files).mode("overwrite")
    with legacy_parquet(df.sparkSession) if legacy else nullcontext():
        if is_path(target):
            writer.parquet(target)
        else:
            writer.saveAsTable(target)
    return target


def replace_snapshot(df: DataFrame, target: str, as_of: dt.date,
                     date_col: str = "tradingdate", files: int | None = None) -> str:
    """Replace date ``as_of``'s slice of the snapshot table ``target``,
    creating the table if absent.  Other dates are untouched.

    For a folder path the slice is the partition folder; for a catalog table it
    is a static-partition ``INSERT OVERWRITE``, which also clears the date when
    ``df`` is empty.
    """
    body = df.drop(date_col) if date_col in df.columns else df
    if is_path(target):
        slice_path = f"{target.rstrip('/')}/{date_col}={as_of.isoformat()}"
        _writer(body, files).mode("overwrite").parquet(slice_path)
        return target
    spark = df.sparkSession
    if not spark.catalog.tableExists(target):
        (_writer(body.withColumn(date_col, F.lit(as_of)), files)
         .partitionBy(date_col).saveAsTable(target))
        return target
    view = f"equitylens_snapshot_{abs(hash((target, as_of)))}"
    (body.repartition(files) if files else body).createOrReplaceTempView(view)
    columns = ", ".join(f"`{c}`" for c in body.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({date_col} = DATE'{as_of}') "
              f"SELECT {columns} FROM {view}")
    spark.catalog.dropTempView(view)
    return target


def replace_dates(df: DataFrame, table: str, dates: list[dt.date],
                  date_col: str = "tradingdate") -> None:
    """Replace the slices of all ``dates`` in the catalog table ``table`` with the rows
    of ``df``, creating the table if absent; a date without rows is cleared.  Other
    dates are untouched, and rows of other dates aren't written.

    ``df`` is computed before anything is replaced.  All dates with rows are then
    replaced by one statement.
    """
    spark = df.sparkSession
    rows = checkpointed(df.where(F.col(date_col).cast("date").isin(dates)))
    held = {x[0] for x in rows.select(F.col(date_col).cast("date")).distinct().collect()}
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.partitionBy(date_col).saveAsTable(table)
    columns = [c for c in rows.columns if c != date_col]
    view = f"equitylens_dates_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    names = ", ".join(f"`{c}`" for c in columns)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({date_col}) "
                  f"SELECT /*+ REBALANCE({date_col}) */ {names}, {date_col} FROM {view}")
    for day in sorted(set(dates) - held):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({date_col} = DATE'{day}') "
                  f"SELECT {names} FROM {view} WHERE false")
    spark.catalog.dropTempView(view)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a snapshot table; ``tradingdate`` comes from the partition folders.
    A known ``schema`` (including the date column) skips schema inference."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_published(spark: SparkSession, path: str, keys: list[str], as_of: dt.date,
                     date_col: str = "tradingdate") -> DataFrame:
    """Each key's newest published snapshot row at or before ``as_of``: the
    partition filter prunes later dates, then one row per key is kept."""
    rows = read_snapshot(spark, path).where(F.col(date_col) <= F.lit(as_of))
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold within the block; the former ones come back after it."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def legacy_parquet(spark: SparkSession):
    """Within the block, write Parquet in the legacy layout with corrected
    INT96 dates, for older readers."""
    return settings(spark, LEGACY_PARQUET)
