"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equitylens.settings import scratch_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: later stages scan the columns that they need, and a lost
    executor costs no more than reading them again.  The files stay until the
    checkpoint folder is cleared.  ``options`` are those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
