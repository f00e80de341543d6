"""Defaults shared by the whole library, and where scratch data may live."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Usual business date of a refresh; every job takes its own date argument.
BUSINESS_DATE = dt.date(2024, 12, 20)

# Smoothing periods of the seven "ema" columns.
EMA_PERIODS = (5, 12, 15, 20, 26, 50, 200)

# Market group whose industry series are all-market.
ALL_MARKETS = "HOHAUP"

# Company types valued on book multiples: securities firm, insurer, bank.
FINANCIAL_TYPES = ("CK", "BH", "NH")

# Longest look-back of any trailing statistic, in bars.
MAX_LOOKBACK = 400


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and staging data.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Raises when neither is set: a machine-local temporary folder
    would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared scratch folder."""
    return f"{scratch_root(spark)}/equitylens-{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise a frame that later stages read more than once.

    Writes it to the session's checkpoint folder (``spark.checkpoint.dir``,
    shared by the cluster) and returns a frame reading from there: every
    consumer scans the written rows instead of recomputing their lineage,
    and a lost executor does not send Spark back to the raw inputs.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)
