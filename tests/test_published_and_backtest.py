"""Snapshots published to catalog tables for a range of dates, what readers see as of
a date, and the backtest of the ratings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equitylens import jobs
from equitylens.__main__ import main
from equitylens.operators import fundamentals, valuation
from equitylens.operators.indicators import stock_snapshot
from equitylens.plans import publish, rating
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs
from tests.compare import assert_frames_close
from tests.conftest import data_dir

FIRST, LAST, NEXT = dt.date(2024, 12, 18), dt.date(2024, 12, 20), dt.date(2024, 12, 23)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    name = "published_test"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp('db')}'")
    jobs.publish_date_range(spark, f"{data_dir()}/sf0.001", FIRST, LAST, name)
    return name


def test_each_published_date_equals_a_single_run(spark, database):
    root = f"{data_dir()}/sf0.001"
    for name, job in (("stock_overview", jobs.stock_overview_columns), ("stock_rating", jobs.stock_rating_columns),
                      ("industry_overview", jobs.industry_overview_columns)):
        stamps = [c for c in ("createdate", "updatedate", "date_create") if c != ""]
        single = job(spark, root, LAST).drop(*stamps)
        table = spark.table(f"{database}.{name}").where(F.col("tradingdate") == F.lit(LAST))
        assert dict(single.dtypes).items() <= dict(table.dtypes).items()
        assert_frames_close(table.select(single.columns), single, rel=1e-8)


def test_only_dates_of_the_range_are_replaced(spark, database):
    root = f"{data_dir()}/sf0.001"
    inputs = Inputs.from_parquet(spark, root)
    before = {tuple(x) for x in publish.published_days(spark, database, [FIRST, dt.date(2024, 12, 19)]).collect()}
    # On the last date the industry feed has gone: its slice is cleared.
    inputs.frames["industry_indexes"] = inputs.industry_indexes.where(F.col("tradingdate") < F.lit(LAST))
    found = {x["table_name"]: x["row_count"] for x in publish.publish_date_range(inputs, LAST, LAST, database).collect()}
    assert found["industry_overview"] == 0 and found["stock_overview"] > 0
    assert {tuple(x) for x in publish.published_days(spark, database, [FIRST, dt.date(2024, 12, 19)]).collect()} == before
    main(["publish_date_range", "--root", root, "--from", str(LAST), "--to", str(NEXT), "--database", database])
    days = {x[0] for x in spark.table(f"{database}.industry_overview").select("tradingdate").distinct().collect()}
    assert days == {FIRST, dt.date(2024, 12, 19), LAST, NEXT}


def test_readers_see_nothing_published_later(spark, database):
    root = f"{data_dir()}/sf0.001"
    at = dt.date(2024, 12, 19)
    got = jobs.published_rows_as_of(spark, root, at, database)
    rows = got.toPandas()
    assert len(rows) and (rows.overview_date == at).all()
    shown = spark.table(f"{database}.stock_overview").where(F.col("tradingdate") == F.lit(at)).select("ticker", "buy_point")
    assert_frames_close(got.select("ticker", "buy_point"), shown)
    assert jobs.published_rows_as_of(spark, root, FIRST - dt.timedelta(1), database).count() == 0


def test_backtest_rates_as_a_run_of_that_date_would(spark, sf001):
    inputs = Inputs.from_parquet(spark, sf001)
    day = dt.date(2024, 9, 30)
    ended = fundamentals.quarter_ended_by(day - dt.timedelta(45))
    bars, feeds = cf.bars_as_stored(inputs.stock_prices), {x: inputs.table(t) for x, t in cf.FEED_TABLES.items()}
    single = rating.rating_from_snapshot(
        stock_snapshot(bars, day), rating.chaikin_money_flow(feeds, day),
        fundamentals.growth_score(inputs.income_statements.where(ended), inputs.balance_sheets.where(ended)),
        valuation.value_score(inputs.daily_ratios, day), rating.quoted_universe(feeds, day), day).toPandas()
    closes = {}
    for ticker, date, close in bars.select("ticker", "tradingdate", "close").orderBy("tradingdate").toPandas().itertuples(index=False):
        closes.setdefault(ticker, []).append((date, close))

    def later(ticker):
        rows = closes[ticker]
        now = max(k for k, x in enumerate(rows) if x[0] <= day)
        return rows[now + 20][1] / rows[now][1] - 1 if now + 20 < len(rows) and rows[now][1] > 0 and rows[now + 20][1] > 0 else None

    single["later"] = [later(x) for x in single.ticker]
    expected = single.groupby("rating_grade").later.agg(["size", "count", "mean"])
    every = jobs.rating_backtest(spark, sf001).toPandas()
    got = every[every.tradingdate == day].set_index("rating_grade")
    assert len(got) == len(expected) > 1
    for grade, row in expected.iterrows():
        assert (got.tickers[grade], got.returns[grade]) == (row["size"], row["count"])
        assert got.mean_return[grade] == pytest.approx(row["mean"], nan_ok=True)
    assert every.tradingdate.max() == dt.date(2024, 12, 31)
