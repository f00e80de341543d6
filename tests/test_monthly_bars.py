"""The bars table kept by month: merging files changes no row, readers see whole
versions, and a stop at any point loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from equitylens import jobs
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs
from equitylens.streaming import monthly
from tests.compare import assert_frames_close


@pytest.fixture()
def landing(spark, tmp_path, odd):
    """Deliveries in files of random rows, of which only two have arrived."""
    prices = Inputs.from_parquet(spark, odd).stock_prices.where("tradingdate >= '2024-11-01'")
    prices.repartition(5).write.parquet(str(tmp_path / "staged"))
    files = sorted(glob.glob(f"{tmp_path}/staged/part-*.parquet"))
    folder = tmp_path / "landing"
    folder.mkdir()
    for x in files[:2]:
        shutil.copy(x, folder)
    return folder, files[2:], cf.conform_price_bars(prices)


def files_by_month(spark, table):
    held = Counter()
    for x in monthly.entries(spark, table):
        held[x["month"]] += x["files"]
    return held


def test_merged_while_deliveries_arrive(spark, tmp_path, landing):
    folder, later, expected = landing
    table, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    run = lambda: monthly.monthly_bars_stream(spark, str(folder), table, checkpoint, 1, merge_every=2)
    run()
    under_way, before = monthly.read_bars(spark, table), monthly.read_bars(spark, table).count()
    for x in later:
        shutil.copy(x, folder)
    writer = run()
    assert under_way.count() == before
    assert_frames_close(monthly.read_bars(spark, table), expected, rel=0)
    assert set(files_by_month(spark, table).values()) == {1}
    version = monthly.newest_version(spark, table)
    assert writer.merge() == 0 and monthly.newest_version(spark, table) == version
    run()
    assert_frames_close(monthly.read_bars(spark, table), expected, rel=0)


def test_replaced_files_go_only_when_asked(spark, tmp_path, landing):
    folder, _, _ = landing
    table = str(tmp_path / "bars")
    writer = monthly.monthly_bars_stream(spark, str(folder), table, str(tmp_path / "checkpoint"), 1)
    before = monthly.read_bars(spark, table).count()
    left = monthly.unlisted(spark, table)
    assert len(left) == 2 and writer.remove_replaced() == []
    writer.keep = dt.timedelta(0)
    assert sorted(writer.remove_replaced()) == left and monthly.unlisted(spark, table) == []
    assert monthly.read_bars(spark, table).count() == before


@pytest.mark.parametrize("dies", ["batch", "merge", "after"])
def test_stopped_anywhere(spark, tmp_path, monkeypatch, landing, dies):
    """The stream dies before or after a version is complete, then runs again."""
    folder, later, expected = landing
    table, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    run = lambda: monthly.monthly_bars_stream(spark, str(folder), table, checkpoint, 1, merge_every=2)
    run()
    for x in later:
        shutil.copy(x, folder)
    before, commit = monthly.read_bars(spark, table).toPandas(), monthly.Writer._commit
    seen = []

    def stops(self, version, listed):
        merging = any(x[1].startswith("merged") and x[1] in self.made for x in listed)
        if dies == "after":
            commit(self, version, listed)
        elif merging == (dies == "batch"):
            return commit(self, version, listed)
        # What a reader finds while the new files lie there unlisted.
        seen.append(len(monthly.read_bars(spark, table).toPandas()))
        raise OSError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(monthly.Writer, "_commit", stops)
        with pytest.raises((StreamingQueryException, OSError)):
            run()
    assert seen and seen[0] >= len(before)
    run()
    assert_frames_close(monthly.read_bars(spark, table), expected, rel=0)


def test_job_returns_clean_bars(spark, odd, tmp_path):
    assert_frames_close(jobs.bars_stream_compaction(spark, odd), jobs.conform_price_bars(spark, odd), rel=0)
    none = Inputs.from_parquet(spark, odd).stock_prices.limit(0)
    none.write.parquet(f"{tmp_path}/stock_prices.parquet")
    assert jobs.bars_stream_compaction(spark, str(tmp_path)).count() == 0
