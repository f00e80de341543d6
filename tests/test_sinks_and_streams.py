"""Snapshot replacement, the daily refresh, and streaming jobs that resume
after a stop and end equal to the batch results.

The small snapshot rows (tickers AAA, BBB) are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from equitylens import jobs
from equitylens.plans import stock
from equitylens.sources import conform as cf
from equitylens.sources.sinks import read_snapshot, replace_snapshot
from equitylens.sources.tables import Inputs
from equitylens.streaming import deliveries as streams
from tests.compare import assert_frames_close

D1, D2 = dt.date(2024, 12, 19), dt.date(2024, 12, 20)


def test_replace_snapshot_is_idempotent_and_clears_empty_dates(spark, tmp_path):
    path = str(tmp_path / "snap")
    rows = spark.createDataFrame([("AAA", 1.0), ("BBB", 2.0)], "ticker string, v double")
    replace_snapshot(rows, path, D1)
    replace_snapshot(rows, path, D2)
    replace_snapshot(rows, path, D2)
    assert read_snapshot(spark, path).where(F.col("tradingdate") == F.lit(D2)).count() == 2
    replace_snapshot(rows.limit(0), path, D2)
    dates = {r[0] for r in read_snapshot(spark, path).select("tradingdate").distinct().collect()}
    assert dates == {D1}


def test_daily_refresh_writes_seven_results(spark, tmp_path):
    root = f"{tmp_path}/refresh"
    from tests.conftest import data_dir
    out = {r["result"]: r["row_count"] for r in
           jobs.daily_refresh(spark, f"{data_dir()}/sf0.001", root).collect()}
    assert set(out) == {"stock_ema", "stock_rsi", "industry_ema", "stock_growth",
                        "stock_overview", "stock_rating", "industry_overview"}
    assert out["stock_overview"] > 0 and out["stock_ema"] > 0
    again = {r["result"]: r["row_count"] for r in
             jobs.daily_refresh(spark, f"{data_dir()}/sf0.001", root).collect()}
    assert again == out
    bucketed = {r["result"]: r["row_count"] for r in
                jobs.daily_refresh(spark, f"{data_dir()}/sf0.001", f"{tmp_path}/bucketed",
                                   bucketed_table="refresh_bars_test").collect()}
    assert bucketed == out


def _landing(spark, tmp_path, prices, parts: int):
    """Split the deliveries into ``parts`` files in random order."""
    staged = str(tmp_path / "staged")
    (prices.withColumn("_part", (F.rand(seed=3) * parts).cast("int"))
     .repartition(parts, "_part").drop("_part").write.parquet(staged))
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def test_bars_stream_resumes_and_equals_batch(spark, tmp_path, odd):
    prices = Inputs.from_parquet(spark, odd).stock_prices
    files = _landing(spark, tmp_path, prices, 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    bars, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    for f in files[:2]:
        shutil.copy(f, landing)
    streams.price_bars_upsert_stream(spark, str(landing), bars, ckpt, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, landing)
    streams.price_bars_upsert_stream(spark, str(landing), bars, ckpt, files_per_batch=1)
    expected = cf.conform_price_bars(prices)
    assert_frames_close(streams.read_bars(spark, bars), expected, rel=0)
    streams.price_bars_upsert_stream(spark, str(landing), bars, ckpt)
    assert_frames_close(streams.read_bars(spark, bars), expected, rel=0)
    rejected = streams.read_quarantine(spark, bars).count()
    reviewed = cf.reviewed_deliveries(prices)
    assert rejected == reviewed.where(F.col("reason").isNotNull()).count()


@pytest.mark.parametrize("job", ["price_bars_upsert_stream", "stock_indicator_stream"])
def test_stream_interrupted_while_writing(spark, tmp_path, monkeypatch, job):
    """The second delivery's batch dies with half of its rows written, then runs again."""
    table, out = tmp_path / "raw" / "stock_prices.parquet", str(tmp_path / "out")
    table.mkdir(parents=True)
    from tests.conftest import data_dir
    prices = Inputs.from_parquet(spark, f"{data_dir()}/sf0.001").stock_prices
    files = _landing(spark, tmp_path, prices, 4)
    assert len(files) > 1
    shutil.copy(files[0], table)
    run, write = getattr(jobs, job), streams.write_batch
    run(spark, str(tmp_path / "raw"), out)

    def dies(rows, path, batch_id):
        write(rows.where("hash(ticker, tradingdate) % 2 = 0"), path, batch_id)
        raise OSError("executor lost")

    for f in files[1:]:
        shutil.copy(f, table)
    with monkeypatch.context() as patch:
        patch.setattr(streams, "write_batch", dies)
        with pytest.raises(StreamingQueryException):
            run(spark, str(tmp_path / "raw"), out)
    got = run(spark, str(tmp_path / "raw"), out)
    if job == "price_bars_upsert_stream":
        assert_frames_close(got, cf.conform_price_bars(prices), rel=0)
    else:
        bars = cf.bars_as_stored(prices)
        expected = stock.stock_ema(bars).join(stock.stock_rsi(bars).drop("closeprice"), ["ticker", "tradingdate"])
        assert_frames_close(got, expected, rel=1e-9)


def test_streams_read_folders_and_other_spellings(spark, tmp_path, odd):
    for name in ("stock_prices", *cf.FEED_TABLES.values()):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "stock_prices":
            rows = rows.withColumnRenamed("volume", "Volume ")
        rows.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    assert_frames_close(jobs.price_bars_upsert_stream(spark, root), jobs.conform_price_bars(spark, odd), rel=0)
    assert_frames_close(jobs.quote_feed_stream(spark, root), jobs.consolidate_exchange_quotes(spark, odd, None), rel=0)
    assert jobs.stock_indicator_stream(spark, root).count() == jobs.stock_ema(spark, odd).count()


def test_stream_without_a_column_fails(spark, tmp_path, odd):
    spark.read.parquet(f"{odd}/stock_prices.parquet").drop("closeprice").write.parquet(f"{tmp_path}/stock_prices.parquet")
    with pytest.raises(ValueError, match="closeprice"):
        jobs.price_bars_upsert_stream(spark, str(tmp_path))


def test_indicator_stream_equals_batch(spark, tmp_path):
    from tests.conftest import data_dir
    prices = Inputs.from_parquet(spark, f"{data_dir()}/sf0.001").stock_prices
    files = _landing(spark, tmp_path, prices, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = [str(tmp_path / n) for n in ("bars", "ind", "ckpt")]
    shutil.copy(files[0], landing)
    streams.stock_indicator_stream(spark, str(landing), *paths)
    for f in files[1:]:
        shutil.copy(f, landing)
    streams.stock_indicator_stream(spark, str(landing), *paths, files_per_batch=1)
    bars = cf.bars_as_stored(prices)
    expected = stock.stock_ema(bars).join(stock.stock_rsi(bars).drop("closeprice"),
                                          ["ticker", "tradingdate"])
    assert_frames_close(streams.read_indicators(spark, paths[1]), expected, rel=1e-9)


def test_quote_stream_equals_batch(spark, odd):
    got = jobs.quote_feed_stream(spark, odd)
    inp = Inputs.from_parquet(spark, odd)
    feeds = {ex: inp.table(t) for ex, t in cf.FEED_TABLES.items()}
    assert_frames_close(got, cf.exchange_quotes(feeds), rel=0)


def test_latest_published_row_per_key(spark, tmp_path):
    from equitylens.sources.sinks import latest_published
    path = str(tmp_path / "published")
    replace_snapshot(spark.createDataFrame([("AAA", 1.0), ("BBB", 2.0)], "ticker string, v double"),
                     path, D1)
    replace_snapshot(spark.createDataFrame([("AAA", 3.0)], "ticker string, v double"), path, D2)
    got = {r["ticker"]: (r["v"], r["tradingdate"]) for r in
           latest_published(spark, path, ["ticker"], D2).collect()}
    assert got == {"AAA": (3.0, D2), "BBB": (2.0, D1)}
    earlier = {r["ticker"]: r["v"] for r in latest_published(spark, path, ["ticker"], D1).collect()}
    assert earlier == {"AAA": 1.0, "BBB": 2.0}


def test_indicators_since_equal_full_history(spark, sf001):
    bars = cf.bars_as_stored(Inputs.from_parquet(spark, sf001).stock_prices)
    since = bars.groupBy("ticker").agg(F.max("tradingdate").alias("last")).select(
        "ticker", F.date_sub("last", 40).alias("_since"))
    got = streams.indicators_since(bars.select("ticker", "tradingdate", "close"), since)
    full = stock.stock_indicators(bars).join(since, "ticker").where(
        F.col("tradingdate") >= F.col("_since")).drop("_since")
    assert_frames_close(got, full, rel=1e-9)


def test_catalog_snapshot_and_inputs(spark, tmp_path):
    from equitylens.sources.sinks import overwrite_table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sinks_test LOCATION '{tmp_path}/db'")
    rows = spark.createDataFrame([("AAA", 1.0), ("BBB", 2.0)], "ticker string, v double")
    table = "sinks_test.rating_slices"
    replace_snapshot(rows, table, D1)
    replace_snapshot(rows, table, D2)
    replace_snapshot(rows.limit(1), table, D2)
    counts = {r["tradingdate"]: r["count"] for r in
              spark.table(table).groupBy("tradingdate").count().collect()}
    assert counts == {D1: 2, D2: 1}
    replace_snapshot(rows.limit(0), table, D2)
    assert {r[0] for r in spark.table(table).select("tradingdate").distinct().collect()} == {D1}
    overwrite_table(rows, "sinks_test.whole")
    overwrite_table(rows.limit(1), "sinks_test.whole")
    assert spark.table("sinks_test.whole").count() == 1


def test_inputs_from_catalog(spark, tmp_path):
    from tests.conftest import data_dir
    from equitylens.sources.schemas import RAW_TABLES
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw_test LOCATION '{tmp_path}/raw'")
    for name in RAW_TABLES:
        spark.read.parquet(f"{data_dir()}/sf0.001/{name}.parquet").write.mode(
            "overwrite").saveAsTable(f"raw_test.{name}")
    inp = Inputs.from_catalog(spark, "raw_test")
    from_files = Inputs.from_parquet(spark, f"{data_dir()}/sf0.001")
    assert_frames_close(stock.stock_ema(cf.bars_as_stored(inp.stock_prices)),
                        stock.stock_ema(cf.bars_as_stored(from_files.stock_prices)))


def test_legacy_parquet_write_restores_settings(spark, tmp_path):
    from equitylens.sources.sinks import overwrite_table
    key = "spark.sql.parquet.writeLegacyFormat"
    before = spark.conf.get(key)
    rows = spark.createDataFrame([("AAA", 1.0)], "ticker string, v double")
    overwrite_table(rows, str(tmp_path / "legacy"), legacy=True)
    assert spark.conf.get(key) == before
    assert spark.read.parquet(str(tmp_path / "legacy")).count() == 1
