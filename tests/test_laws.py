"""Laws the results obey: input order and partitioning change nothing, rows
dated after the business date change nothing, many-date runs equal
single-date runs, approximate ranks stay within their bound."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from equitylens import jobs
from equitylens.operators.indicators import stock_snapshot
from equitylens.plans import stock
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs
from tests.compare import assert_frames_close

D = dt.date(2024, 12, 20)
EARLIER = dt.date(2024, 12, 13)


def test_conformed_bars_ignore_order_and_partitioning(spark, odd):
    prices = Inputs.from_parquet(spark, odd).stock_prices
    shuffled = prices.repartition(13).orderBy(F.rand(seed=7))
    assert_frames_close(cf.conform_price_bars(shuffled), cf.conform_price_bars(prices), rel=0)


def test_rows_after_business_date_change_nothing(spark, sf001):
    inp = Inputs.from_parquet(spark, sf001)
    bars = cf.bars_as_stored(inp.stock_prices)
    cut = bars.where(F.col("tradingdate") <= F.lit(D))
    assert_frames_close(stock_snapshot(bars, D), stock_snapshot(cut, D))
    feeds = {ex: inp.table(t) for ex, t in cf.FEED_TABLES.items()}
    quotes = cf.exchange_quotes(feeds, D)
    assert quotes.where(F.col("tradingdate") > F.lit(D)).count() == 0


def test_rsi_within_bounds(spark, sf001):
    out = jobs.stock_rsi(spark, sf001)
    assert out.where(F.col("rsi").isNotNull() & ((F.col("rsi") < 0) | (F.col("rsi") > 100))
                     ).count() == 0


def test_snapshots_have_one_row_per_key(spark, sf001):
    for name in ("stock_overview", "composite_rating", "stock_rsi_as_of"):
        df = getattr(jobs, name)(spark, sf001)
        assert df.count() == df.select("ticker").distinct().count(), name


def test_approximate_ranks_within_one_percent(spark, sf001):
    exact = {r["ticker"]: r for r in jobs.market_rank_scores(spark, sf001).collect()}
    approx = {r["ticker"]: r for r in jobs.approx_market_rank_scores(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for t, e in exact.items():
        a = approx[t]
        for col, bound in (("liquidity", 1), ("marcap_rank", 1), ("uptrend_rank", 1),
                           ("accumulate_rank", 1), ("buy_point", 1), ("cash_flow_rank", 0.1),
                           ("cash_flow_momentum_rank", 0.1)):
            assert abs(a[col] - e[col]) <= bound + 1e-9, (t, col)
            assert 0 < a[col] <= (100 if bound == 1 else 10)
        assert a["buy_point"] == pytest.approx((a["accumulate_rank"] + a["uptrend_rank"]) / 2)


@pytest.mark.parametrize("history, single", [
    ("stock_overview_backfill", "stock_overview"),
    ("industry_overview_backfill", "industry_overview"),
    ("stock_rating_backfill", "stock_rating"),
])
def test_backfill_equals_single_date_runs(spark, sf001, history, single):
    many = getattr(jobs, history)(spark, sf001, EARLIER, D)
    volatile = [c for c in ("createdate", "updatedate", "date_create") if c in many.columns]
    for day in (EARLIER, D):
        one = getattr(jobs, single)(spark, sf001, day)
        assert_frames_close(many.where(F.col("tradingdate") == F.lit(day)).drop(*volatile),
                            one.drop(*volatile).withColumn("tradingdate", F.lit(day)),
                            rel=1e-9)


def test_liquidity_history_equals_daily_ranking(spark, sf001):
    history = jobs.liquidity_rank_history(spark, sf001, EARLIER, D)
    for day in (EARLIER, D):
        ranks = jobs.market_rank_scores(spark, sf001, day).select(
            F.lit(day).alias("tradingdate"), "ticker", "liquidity")
        got = history.where(F.col("tradingdate") == F.lit(day)).drop("average_price_10d")
        assert_frames_close(got, ranks, rel=1e-9)


def test_market_ranks_use_every_priced_ticker(spark, sf001):
    snap = stock_snapshot(cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices), D)
    scores = stock.market_rank_scores(stock.market_rank_inputs(
        stock.with_signals(snap),
        jobs.latest_stock_ratios(spark, sf001)))
    n = snap.count()
    assert scores.count() == n and {r["universe"] for r in scores.collect()} == {n}


def test_ranks_equal_plain_windows(spark):
    """Groups, ties, NULLs and one value on a third of the rows."""
    from equitylens.operators.ranking import ascending_ranks
    rows = spark.range(3000).select(
        F.col("id"), (F.col("id") % 3 == 0).alias("part"),
        F.when(F.col("id") % 3 == 1, F.lit(-999.0)).when(F.col("id") % 50 == 0, F.lit(None))
        .otherwise((F.xxhash64("id") % 400).cast("double")).alias("x"),
        (F.xxhash64("id", F.lit(1)) / 7).alias("y"))
    found = ascending_ranks(rows, ["id"], ["x", "y"], groups=["part"], buckets=8)
    part = Window.partitionBy("part")
    expected = rows.select("*", *[
        F.rank().over(part.orderBy(F.col(v).asc_nulls_first())).cast("long").alias(f"{v}_rank")
        for v in "xy"], F.count("*").over(part).alias("group_size"))
    assert_frames_close(found.select(*expected.columns), expected, rel=0)


def test_constant_series_scores_four(spark):
    from equitylens.functions.columns import band_points
    rows = spark.range(400).select(F.explode(F.array(*map(F.lit, (1.07, 1.14, 1.21)))).alias("x"))
    stats = rows.groupBy("x").agg(F.avg("x").alias("mean"), F.stddev("x").alias("sd"))
    assert [r[0] for r in stats.select(band_points("x", "mean", "sd")).collect()] == [4, 4, 4]
    one = rows.limit(1).agg(F.max("x").alias("x"), F.avg("x").alias("mean"), F.stddev("x").alias("sd"))
    assert one.select(band_points("x", "mean", "sd")).first()[0] == 0


def test_missing_column_is_an_error(spark, sf001, tmp_path):
    bars = spark.read.parquet(f"{sf001}/stock_prices.parquet").limit(5)
    bars.drop("closeprice").write.parquet(str(tmp_path / "stock_prices.parquet"))
    with pytest.raises(ValueError, match="closeprice"):
        Inputs.from_parquet(spark, str(tmp_path)).table("stock_prices")


def test_point_in_time_overview_cuts_only_balance_growth(spark, sf001):
    from equitylens.operators import fundamentals
    plain = jobs.stock_overview(spark, sf001)
    pit = jobs.point_in_time_overview(spark, sf001)
    growth = ["total_assets_growth", "paid_in_capital_growth"]
    assert_frames_close(pit.drop(*growth), plain.drop(*growth), rel=0)
    cut = fundamentals.balance_growth(Inputs.from_parquet(spark, sf001).balance_sheets, D)
    expected = pit.select("ticker").join(cut.select("ticker", *growth), "ticker", "left")
    assert_frames_close(pit.select("ticker", *growth), expected, rel=0)
