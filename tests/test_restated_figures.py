"""How far back restated figures look.  The small rows (AAA) are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from equitylens.operators import snapshots
from equitylens.sources.schemas import RAW_TABLES


def test_only_months_within_reach_are_read_in_full(spark):
    """31 bars in March and 18 in February are one short of the mean's 50, so January counts."""
    days = [dt.date(2024, 3, k) for k in range(1, 32)] + [dt.date(2024, 2, k) for k in range(1, 19)]
    days += [dt.date(2024, 1, 31), dt.date(2023, 12, 29), dt.date(2023, 11, 30)]
    rows = [{"ticker": "AAA", "tradingdate": day, "closeprice": 10.0 + day.day, "volume": 100,
             "updated_at": dt.datetime.combine(day, dt.time(15))} for day in days]
    first = dt.date(2024, 4, 1)
    today = {**rows[0], "tradingdate": first, "updated_at": dt.datetime(2024, 4, 1, 15)}
    # Corrections of a bar within reach and of one before it, both after the first date.
    late = [{**row, "closeprice": 99.0, "updated_at": dt.datetime(2024, 4, 3, 15)} for row in (rows[30], rows[-1])]
    prices = spark.createDataFrame([*rows, today, *late], RAW_TABLES["stock_prices"])
    reach = snapshots._reach(prices, first, F.to_date("updated_at")).collect()
    assert [tuple(x) for x in reach] == [("AAA", dt.date(2024, 1, 1))]
    found = snapshots.restated_snapshots(prices, first, dt.date(2024, 4, 5)).collect()
    seen = [11.0] + [10.0 + day.day for day in days[:49]]
    assert [(x.tradingdate, x.closeprice_then, x.closeprice_now, x.total_volume_20d_now) for x in found] == [(first, 11.0, 11.0, 2000)]
    assert abs(found[0].average_price_50d_then - sum(seen) / 50) < 1e-9
    assert abs(found[0].average_price_50d_now - (sum(seen) - 41.0 + 99.0) / 50) < 1e-9
