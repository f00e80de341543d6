"""Price quantiles from monthly summaries stay within their bound of the exact ranks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from equitylens import jobs
from equitylens.operators import distribution


def assert_within_bound(row, own: np.ndarray) -> None:
    own = np.sort(own)
    assert (row.prices, row.min_price, row.max_price) == (len(own), own[0], own[-1])
    values = [row[f"p{round(100 * q):02d}"] for q in distribution.QUANTILES]
    assert values == sorted(values) and own[0] <= values[0] and values[-1] <= own[-1]
    for q, value in zip(distribution.QUANTILES, values):
        assert np.searchsorted(own, value, "left") <= (q + 0.01) * len(own)
        assert np.searchsorted(own, value, "right") >= (q - 0.01) * len(own)


@pytest.mark.parametrize(("table", "first", "last"), [
    ("sf001", dt.date(2015, 1, 1), dt.date(2024, 12, 1)), ("sf001", dt.date(2019, 3, 9), dt.date(2021, 2, 28)),
    ("odd", dt.date(2015, 1, 1), dt.date(2024, 12, 1)),
])
def test_quantiles_of_any_months(spark, request, table, first, last):
    root = request.getfixturevalue(table)
    until = (last.replace(day=1) + dt.timedelta(32)).replace(day=1)
    rows = spark.read.parquet(f"{root}/stock_prices.parquet").distinct().where(
        (F.col("closeprice") > 0) & (F.col("tradingdate") >= F.lit(first.replace(day=1))) & (F.col("tradingdate") < F.lit(until)))
    prices = rows.select(F.upper(F.trim("ticker")).alias("ticker"), "closeprice").toPandas().groupby("ticker").closeprice
    found = jobs.price_distribution(spark, root, first, last).toPandas().set_index("ticker")
    assert len(found) == len(prices)
    for ticker, own in prices:
        assert_within_bound(found.loc[ticker], own.to_numpy())


def test_quantiles_of_an_active_ticker(spark):
    """Made up: far more prices than a summary keeps, falling from month to month."""
    day = F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") / 500).cast("int"))
    rows = spark.range(300_000).select(
        F.lit("AAA").alias("ticker"), day.alias("tradingdate"), F.timestamp_seconds("id").alias("updated_at"),
        (1e6 - F.col("id") + F.pmod(F.xxhash64("id"), F.lit(50_000))).cast("double").alias("closeprice"))
    summaries = distribution.monthly_price_summaries(rows)
    assert summaries.agg(F.max(F.octet_length("sketch"))).first()[0] < 100_000
    found = distribution.price_distribution(summaries, dt.date(2020, 1, 1), dt.date(2022, 1, 1)).toPandas()
    assert_within_bound(found.iloc[0], rows.select("closeprice").toPandas().closeprice.to_numpy())
