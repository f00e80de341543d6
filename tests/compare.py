"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "stock_prices", "hose_quotes", "hnx_quotes", "upcom_quotes", "daily_ratios",
    "income_statements", "balance_sheets", "organizations", "icb_industries",
    "industry_indexes", "industry_ratios",
)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v, digits: int) -> str:
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "∅"
        if v == 0:
            return "0"
        return f"{v:.{digits}g}"
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:19]
        return text[:10] if text.endswith("T00:00:00") else text
    return str(v)


def _close(x, y, rel: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return _cell(x, 17) == _cell(y, 17)


def _records(df: pd.DataFrame) -> list[tuple]:
    floats = [df[c].dtype.kind == "f" for c in df.columns]
    clean = df.astype(object).where(df.notna(), None)
    recs = [tuple(float(v) if is_float and v is not None else v
                  for v, is_float in zip(rec, floats))
            for rec in clean.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple(_cell(v, 6) for v in r))


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9) -> None:
    expected = duckdb_frame(root, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    a, e = _records(actual), _records(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    diff = [(x, y) for x, y in zip(a, e)
            if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_frames_close(actual, expected, rel: float = 1e-9) -> None:
    """Two Spark frames hold the same rows (order-insensitive, floats within
    ``rel``)."""
    a_pd, e_pd = actual.toPandas(), expected.toPandas()
    assert list(a_pd.columns) == list(e_pd.columns)
    a, e = _records(a_pd), _records(e_pd)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diff = [(x, y) for x, y in zip(a, e)
            if not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
