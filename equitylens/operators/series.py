"""Keyed time-series building blocks: cut-offs, latest rows, newest-N rows.

Per-key windows partition by the entity key only.  After de-duplication a
ticker or industry holds at most one row per trading day, so a window
partition is bounded by the calendar (about 2,600 rows for ten years), not by
the size of the market.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def up_to(df: DataFrame, as_of: dt.date, date_col: str = "tradingdate") -> DataFrame:
    """History through ``as_of``, inclusive.  Placed before any window so the
    filter reaches the Parquet scan."""
    return df.where(F.col(date_col) <= F.lit(as_of))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   values: Sequence[str] | None = None) -> DataFrame:
    """The newest whole row per key by ``order``; its NULLs are kept.

    A hash aggregate of ``max_by`` per value column (map-side combined), not a
    sort: rows sharing the newest ``order`` value must be copies.
    """
    values = [c for c in (values or df.columns) if c not in keys and c != order]
    return df.groupBy(*keys).agg(
        F.max(order).alias(order),
        *[F.max_by(c, order).alias(c) for c in values],
    )


def recency(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    """Window numbering rows of a key newest first."""
    cols = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    return Window.partitionBy(*keys).orderBy(*cols)


def newest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                n: int, rn: str = "rn") -> DataFrame:
    """The newest ``n`` rows per key, numbered from 1 (newest).

    The literal bound directly above ``row_number`` lets Spark plan a
    WindowGroupLimit, which drops rows before the full sort.
    """
    w = recency(keys, order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)


def last_n_bars(bars: DataFrame, as_of: dt.date, n: int = 400) -> DataFrame:
    """The newest ``n`` bars of every ticker up to ``as_of``; rn counts rows."""
    return newest_rows(up_to(bars, as_of), ["ticker"], ["tradingdate"], n).select(
        "ticker", "tradingdate", "rn", "close", "volume")


def latest_bar_as_of(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's newest bar dated at or before ``as_of``, whole, with its
    age in calendar days."""
    latest = latest_per_key(up_to(bars, as_of), ["ticker"], "tradingdate",
                            ["open", "high", "low", "close", "volume"])
    return latest.select(
        "ticker", "tradingdate", "open", "high", "low", "close", "volume",
        F.datediff(F.lit(as_of), F.col("tradingdate")).alias("days_stale"),
    )


def spread_over_dates(df: DataFrame, dates: DataFrame, start: dt.date, end: dt.date,
                      date_col: str = "tradingdate", until: str = "valid_until",
                      out: str = "snapshot_date") -> DataFrame:
    """Repeat each row for every snapshot date its validity range covers.

    ``dates`` is the set of snapshot dates (one column ``out``) within
    ``[start, end]``; it is bounded by the length of that range.  Each row is
    expanded to the calendar days it covers inside the range and then joined
    to the snapshot dates, so the output has one row per (key, snapshot date)
    and no pair of unrelated rows is ever formed.
    """
    lo = F.greatest(F.col(date_col), F.lit(start))
    hi = F.least(F.coalesce(F.col(until), F.lit(end)), F.lit(end))
    covered = (df.where((F.col(date_col) <= F.lit(end))
                        & (F.col(until).isNull() | (F.col(until) >= F.lit(start))))
               .withColumn(out, F.explode(F.sequence(lo, hi))))
    return covered.join(dates.select(out), out, "left_semi")
