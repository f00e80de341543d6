"""Scores and states of many dates in one pass.  The small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from equitylens.functions.columns import band_points
from equitylens.operators import valuation
from equitylens.operators.indicators import money_flow
from equitylens.plans import backfill, backtest, publish
from equitylens.sources.schemas import RAW_TABLES
from equitylens.sources.tables import Inputs


def test_value_history_averages_over_snapshot_dates_only(spark):
    """As of each date a ticker has its newest five ratios' mean and deviation, missing
    values skipped; no sum runs over a frame for each ratio."""
    start = dt.date(2024, 1, 1)
    series = {"AAA": [9.0, 1.0, None, 4.0, 2.0, 8.0, 8.0, 3.0, 20.0, 1.0], "BBB": [5.0] * 10}
    rows = [{"ticker": t, "tradingdate": start + dt.timedelta(3 * k), "rtd21": x, "rtd25": x}
            for t, values in series.items() for k, x in enumerate(values)]
    ratios = spark.createDataFrame([*rows, rows[0]], RAW_TABLES["daily_ratios"])
    days = [start + dt.timedelta(k) for k in (0, 13, 24, 60)]
    dates = spark.createDataFrame([(x,) for x in days], "snapshot_date date")
    history = backtest.value_history(ratios, dates, 5)
    assert "specifiedwindowframe" not in history._jdf.queryExecution().optimizedPlan().toString().replace(
        "specifiedwindowframe(RowFrame, 5, 5)", "")
    found = {(x.ticker, x.snapshot_date): x.value for x in history.collect()}
    expected = []
    for t, values in series.items():
        for day in days:
            newest = values[:(day - start).days // 3 + 1][-5:]
            known = [x for x in newest if x is not None]
            expected.append((t, day, newest[-1], statistics.fmean(known), statistics.stdev(known) if len(known) > 1 else None))
    plain = spark.createDataFrame(expected, "ticker string, day date, x double, m double, s double").select(
        "ticker", "day", band_points("x", "m", "s").cast("double").alias("value")).collect()
    assert found == {(x.ticker, x.day): x.value for x in plain}


def test_published_range_computes_stock_states_once(spark, sf001, monkeypatch):
    """Overview and rating start from the same states."""
    calls, whole = [], backfill.stock_state_history
    monkeypatch.setattr(backfill, "stock_state_history", lambda *a: calls.append(1) or whole(*a))
    spark.sql("CREATE DATABASE states_once")
    day = dt.date(2024, 12, 20)
    found = publish.publish_date_range(Inputs.from_parquet(spark, sf001), day, day, "states_once").collect()
    assert len(calls) == 1 and len(found) == 3 and all(x.row_count for x in found)


def test_ratio_history_equals_single_dates(spark):
    """Silent and new tickers, missing values and repeated rows included."""
    start = dt.date(2024, 12, 2)
    series = {"OLD": range(-40, -20), "NEW": range(3, 9), "BANK": range(-12, 9, 2), "GAPS": [-30, -29, 4], "LATE": [12]}
    rows = [{"ticker": t, "tradingdate": start + dt.timedelta(k), "rtd11": None if k % 5 == 4 else float(k),
             "rtd7": 100.0 + k, "rtd14": float(k % 3), "rtd21": None if k % 4 == 0 else 10.0 + k, "rtd25": 1.0 + k / 8}
            for t, days in series.items() for k in days]
    ratios = spark.createDataFrame([*rows, *rows[::2]], RAW_TABLES["daily_ratios"])
    organizations = spark.createDataFrame([{"ticker": "BANK", "comtypecode": "NH"}], RAW_TABLES["organizations"])
    days = [start, start + dt.timedelta(4), start + dt.timedelta(8)]
    dates = spark.createDataFrame([(x,) for x in days], "snapshot_date date")
    found = backfill.ratio_history(ratios, organizations, days[0], days[-1], dates, rows=5)
    for day in days:
        single = valuation.latest_stock_ratios(ratios, day).join(
            valuation.sector_multiple(ratios, organizations, day, rows=5), "ticker")
        columns = [c for c in found.columns if c != "snapshot_date"]
        assert sorted(map(repr, found.where(F.col("snapshot_date") == day).select(columns).collect())) == sorted(
            map(repr, single.select(columns).collect()))


def test_rows_of_a_range_are_shuffled_once(spark):
    """Windows by ticker use the partitioning that choosing the rows has made."""
    first = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([(t, first + dt.timedelta(k)) for t in "ABC" for k in range(0, 40, len(t) + ord(t) % 3)],
                                 "ticker string, tradingdate date")
    start, end = first + dt.timedelta(20), first + dt.timedelta(30)
    rows = backfill.rows_for_range(bars, start, end, 4)
    later = rows.select("*", F.lead("tradingdate").over(Window.partitionBy("ticker").orderBy("tradingdate")))
    assert later._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found, all_rows = {tuple(x) for x in rows.collect()}, sorted(map(tuple, bars.collect()))
    for t in "ABC":
        dated = [x for x in all_rows if x[0] == t and x[1] <= end]
        needed = [*[x for x in dated if x[1] < start][-4:], *[x for x in dated if x[1] >= start]]
        assert found >= set(needed) and {x for x in found if x[0] == t} <= set(dated)


def test_money_flow_history_reads_needed_quotes_only(spark):
    """As of each date a ticker's flow equals the single-date one, with missing values, days
    on several exchanges and silent tickers, and older quotes are left out before the shuffle."""
    start = dt.date(2024, 12, 2)
    series = {"OLD": range(-40, -20), "BOTH": range(-20, 9), "NEW": range(3, 9), "GAPS": [-30, -29, 4], "LATE": [12]}
    quotes = spark.createDataFrame(
        [(t, start + dt.timedelta(k), exchange, None if k % 7 == 3 else 12.0 + k % 5, 10.0, 10.0 + k % 3, None if k % 6 == 5 else 100 + k)
         for t, days in series.items() for k in days for exchange in (("HOSE", "HNX", "UPCOM") if t == "BOTH" else ("HNX",))],
        "ticker string, tradingdate date, exchange string, high double, low double, close double, volume long")
    days = [start, start + dt.timedelta(4), start + dt.timedelta(8)]
    dates = spark.createDataFrame([(x,) for x in days], "snapshot_date date")
    history = backfill.money_flow_history(quotes, days[0], days[-1], dates, 5)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange hashpartitioning(ticker"):]
    found = {(x.ticker, x.snapshot_date): round(x.money_flow, 9) for x in history.collect()}
    single = {(x.ticker, day): round(x.money_flow, 9) for day in days
              for x in money_flow(quotes.where(F.col("tradingdate") <= day), 5).collect()}
    assert found == single
