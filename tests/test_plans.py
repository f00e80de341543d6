"""Physical plan shapes: no Python evaluation, filters and pruning at the
scan, one partitioning for all trailing statistics, and no single-partition
exchange over bar-level data."""

from __future__ import annotations

import datetime as dt
import re

from equitylens.operators.indicators import stock_snapshot
from equitylens.operators.ranking import ascending_ranks
from equitylens.plans import stock
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs

D = dt.date(2024, 12, 20)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan(spark, sf001):
    bars = cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices)
    plan = physical(stock.with_signals(stock_snapshot(bars, D)))
    assert "EvalPython" not in plan
    exchanges = re.findall(r"Exchange (\w+)", plan)
    # De-duplication by (ticker, day), then one partitioning by ticker for the
    # window and every aggregate after it.
    assert exchanges == ["hashpartitioning", "hashpartitioning"], exchanges
    assert "SinglePartition" not in plan
    assert "LessThanOrEqual(tradingdate,2024-12-20)" in plan
    assert "highestprice" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_indicator_history_plan(spark, sf001):
    bars = cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices)
    plan = physical(stock.stock_indicators(bars))
    assert "EvalPython" not in plan and "SinglePartition" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_distributed_rank_plan_has_no_single_partition_exchange(spark, sf001):
    bars = cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices)
    snap = stock.with_signals(stock_snapshot(bars, D)).select("ticker", "uptrend")
    plan = physical(ascending_ranks(snap, ["ticker"], ["uptrend"]))
    assert "SinglePartition" not in plan.replace("BroadcastExchange", "")
    assert "EvalPython" not in plan


def test_hot_key_is_combined_before_the_shuffle(spark):
    # Made-up deliveries: one ticker-day holds a third of all rows as intraday
    # snapshots with a rising close; the last one is final.
    import datetime as _dt
    base = _dt.datetime(2024, 12, 20, 2, 0, 0)
    hot = [("HOTX", D, 10.0, 12.0, 9.0, 10.0 + i / 1000, 100 + i,
            base + _dt.timedelta(seconds=i)) for i in range(3000)]
    calm = [(f"T{k:03d}", D - _dt.timedelta(days=d), 5.0, 6.0, 4.0, 5.5, 10, base)
            for k in range(300) for d in range(20)]
    prices = spark.createDataFrame(hot + calm,
                                   "ticker string, tradingdate date, openprice double, "
                                   "highestprice double, lowestprice double, closeprice double, "
                                   "volume bigint, updated_at timestamp").repartition(16)
    bars = cf.conform_price_bars(prices)
    plan = physical(bars)
    partial = plan.index("partial_max_by")
    assert partial > plan.index("Exchange hashpartitioning")  # printed top-down: partial below
    row = bars.where("ticker = 'HOTX'").first()
    assert row["close"] == 10.0 + 2999 / 1000 and row["volume"] == 3099
    assert bars.count() == 1 + 300 * 20


def test_bucketed_bars_need_no_shuffle_for_ticker_windows(spark, sf001, tmp_path):
    from equitylens.plans.refresh import write_bars
    bars = cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices)
    stored = write_bars(bars, str(tmp_path), bucketed_table="bucketed_bars_test", buckets=8)
    plan = physical(stock.stock_indicators(stored))
    assert "Exchange" not in plan
    snap_plan = physical(stock_snapshot(stored, D))
    assert "Exchange" not in snap_plan
    assert stored.count() == bars.count()
