"""Streams that wait for what doesn't come: alerts for silent tickers, and quotes
matched with price deliveries.  Small rows (AAA, BBB) are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from equitylens import jobs
from equitylens.sources import conform as cf
from equitylens.sources.schemas import RAW_TABLES
from equitylens.sources.tables import Inputs
from equitylens.streaming import matching, silence
from tests.compare import assert_frames_close

DAY = dt.date(2024, 1, 1)


def deliver(spark, folder, *days: tuple[str, int]) -> None:
    """One more file with a delivery on the given days (counted from 0) of tickers."""
    rows = [{"ticker": t, "tradingdate": DAY + dt.timedelta(k), "closeprice": 10.0, "volume": 1,
             "updated_at": dt.datetime(2024, 1, 1, 15) + dt.timedelta(k)} for t, k in days]
    spark.createDataFrame(rows, RAW_TABLES["stock_prices"]).coalesce(1).write.mode("append").parquet(str(folder))


def test_one_alert_a_silence_while_it_lasts(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    run = lambda: silence.silent_ticker_stream(spark, str(landing), table, str(tmp_path / "checkpoint"), 1)
    days = lambda rows: sorted((x.ticker, (x.last_date - DAY).days, x.resumed_on and (x.resumed_on - DAY).days)
                               for x in rows.collect())
    deliver(spark, landing, ("AAA", 0), ("BBB", 0), ("BBB", 14))
    run()
    # Fourteen days are no silence.
    assert days(silence.read_silences(spark, table)) == []
    deliver(spark, landing, ("BBB", 28))
    run()
    assert days(silence.read_alerts(spark, table)) == [("AAA", 0, None)]
    deliver(spark, landing, ("BBB", 40), (" aaa", 41))
    run()
    run()
    assert days(silence.read_alerts(spark, table)) == [("AAA", 0, None)]
    assert days(silence.read_silences(spark, table)) == [("AAA", 0, 41)]
    # A late row splits the silence, the next one ends its first part.
    deliver(spark, landing, ("AAA", 20))
    run()
    assert days(silence.read_silences(spark, table)) == [("AAA", 0, 20), ("AAA", 20, 41)]
    deliver(spark, landing, ("AAA", 10))
    run()
    assert days(silence.read_silences(spark, table)) == [("AAA", 20, 41)]
    assert days(silence.read_alerts(spark, table)) == [("AAA", 0, None), ("AAA", 20, 41)]


@pytest.fixture()
def parts(spark, tmp_path, odd):
    """The odd deliveries in six files of random rows."""
    prices = Inputs.from_parquet(spark, odd).stock_prices
    prices.repartition(6).write.parquet(str(tmp_path / "staged"))
    return sorted(glob.glob(f"{tmp_path}/staged/part-*.parquet"))


def test_silences_in_any_order_and_after_a_crash(spark, tmp_path, odd, parts, monkeypatch):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    run = lambda: silence.silent_ticker_stream(spark, str(landing), table, str(tmp_path / "checkpoint"), 1)
    shutil.copy(parts[3], landing)
    run()
    for x in parts:
        shutil.copy(x, landing)
    whole, calls = silence.silences, []

    def dies(*arguments):
        calls.append(1)
        if len(calls) == 3:
            raise OSError("executor lost")
        return whole(*arguments)

    with monkeypatch.context() as patch:
        patch.setattr(silence, "silences", dies)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert_frames_close(silence.read_silences(spark, table), jobs.silent_ticker_alerts(spark, odd))
    alerts = silence.read_alerts(spark, table)
    assert alerts.count() == alerts.select("ticker", "last_date").distinct().count()


def test_matches_of_recent_days_arrive_in_parts(spark, tmp_path, odd):
    """Files of one month, so that no row is later than the streams wait."""
    inputs = Inputs.from_parquet(spark, odd)
    recent = F.col("tradingdate").between("2024-11-25", "2024-12-20")
    frames = {name: inputs.table(name).where(recent) for name in ("stock_prices", *cf.FEED_TABLES.values())}
    for name, frame in frames.items():
        frame.repartition(3).write.parquet(f"{tmp_path}/{name}")
    feeds = {exchange: f"{tmp_path}/{name}" for exchange, name in cf.FEED_TABLES.items()}
    table, checkpoint = str(tmp_path / "matches"), str(tmp_path / "checkpoint")
    run = lambda: matching.quote_delivery_match_stream(spark, f"{tmp_path}/stock_prices", feeds, table, checkpoint, 1)
    run()
    quotes = cf.exchange_quotes({x: frames[name] for x, name in cf.FEED_TABLES.items()})
    expected = jobs.quote_delivery_match_stream(spark, odd).where(recent)
    assert_frames_close(matching.read_matches(spark, table, quotes), expected)
    run()
    assert_frames_close(matching.read_matches(spark, table, quotes), expected)


def test_unmatched_quotes_are_reported_once_their_time_has_passed(spark, tmp_path):
    quote = lambda k: {"ticker": "AAA", "tradingdate": DAY + dt.timedelta(k), "closeprice": 5.0, "status": 1}
    spark.createDataFrame([quote(0), quote(1), quote(1), quote(60)], RAW_TABLES["upcom_quotes"]).write.parquet(f"{tmp_path}/quotes")
    deliver(spark, tmp_path / "prices", ("aaa ", 1), ("AAA", 60), ("BBB", 0))
    matching.quote_delivery_match_stream(spark, f"{tmp_path}/prices", {"UPCOM": f"{tmp_path}/quotes"}, f"{tmp_path}/t", f"{tmp_path}/c")
    found = spark.read.parquet(f"{tmp_path}/t").orderBy("tradingdate").collect()
    assert [((x.tradingdate - DAY).days, x.delivered_close) for x in found] == [(0, None), (1, 10.0), (60, 10.0)]


def test_waiting_rows_are_those_of_recent_days(spark, tmp_path):
    """Each file is a batch.  What may still match waits beside the table, not in a store
    of all rows; quotes wait as long as deliveries lag behind, and copies count once."""
    table, days = f"{tmp_path}/t", lambda rows: sorted(((x.tradingdate - DAY).days, x.delivered_close) for x in rows.collect())
    run = lambda: matching.quote_delivery_match_stream(
        spark, f"{tmp_path}/prices", {"UPCOM": f"{tmp_path}/quotes"}, table, f"{tmp_path}/c", 1)
    waiting = lambda: spark.read.parquet(max(glob.glob(f"{table}/_waiting/batch=*"), key=lambda x: int(x.rsplit("=")[-1])))

    def quote(*numbers: int):
        rows = [{"ticker": "AAA", "tradingdate": DAY + dt.timedelta(k), "closeprice": 5.0, "status": 1} for k in numbers]
        spark.createDataFrame(rows, RAW_TABLES["upcom_quotes"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/quotes")
        return cf.exchange_quotes({"UPCOM": spark.read.parquet(f"{tmp_path}/quotes")})

    quotes = quote(0, 1, 2, 90)
    deliver(spark, tmp_path / "prices", ("AAA", 1), ("AAA", 3))
    run()
    assert days(spark.read.parquet(table)) == [(1, 10.0)]
    assert days(matching.read_matches(spark, table, quotes)) == [(0, None), (1, 10.0), (2, None), (90, None)]
    deliver(spark, tmp_path / "prices", ("AAA", 1), ("AAA", 2), ("AAA", 90))
    quotes = quote(1, 3)
    run()
    expected = [(0, None), (1, 10.0), (2, 10.0), (3, 10.0), (90, 10.0)]
    assert days(spark.read.parquet(table)) == expected
    assert days(matching.read_matches(spark, table, quotes)) == expected
    assert {(x.tradingdate - DAY).days for x in waiting().collect()} == {90}
