"""Exact places in a global order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``name``: each row's place from 0 within its ``group``, in the order of the
    column ``bucket``, which goes, and then ``order``.

    Only rows of one bucket meet in a task; the buckets before it count through
    a table of bucket sizes.  Group columns can't be null.
    """
    keys = [*group, "bucket"]
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("held"))
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn(name, within)
        .join(sizes, keys)
        .withColumn(name, F.col("earlier") + F.col(name) - 1)
        .drop("earlier", "bucket")
    )
