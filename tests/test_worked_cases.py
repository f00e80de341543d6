"""Worked cases for formulas, boundaries and fallbacks on small hand-built rows.

All tickers, prices and statements here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equitylens.functions.columns import (
    band_points,
    clipped_growth_sql,
    growth_points,
    letter_grade,
    momentum_grade,
    rating_grade,
)
from equitylens.operators import fundamentals, valuation
from equitylens.operators.indicators import (
    industry_signal_columns,
    industry_snapshot,
    money_flow,
    rolling_price_stats,
    rsi,
    smooth_expanding,
    smooth_rolling,
    stock_snapshot,
)
from equitylens.operators.ranking import approx_ascending_ranks, ascending_ranks
from equitylens.plans import rating, stock
from equitylens.sources.schemas import BALANCE_SHEETS, INCOME_STATEMENTS

D = dt.date(2024, 12, 20)
DAY = dt.timedelta(days=1)


def approx(x, digits=6):
    return None if x is None else round(x, digits)


def bars_frame(spark, closes, ticker="AAA", end=D, volume=1000, start=None):
    """One bar per calendar day ending at ``end`` (or starting at ``start``)."""
    first = start or end - DAY * (len(closes) - 1)
    rows = [(ticker, first + DAY * i, *(float(c),) * 4, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "ticker string, tradingdate date, open double, high double, low double, "
              "close double, volume bigint")


def column(df, name, order="tradingdate"):
    return [approx(r[name]) for r in df.orderBy(order).collect()]


def test_expanding_smoothing_is_not_recursive(spark):
    out = smooth_expanding(bars_frame(spark, [10, 11, 13, 12, 12]), periods=[2])
    assert column(out, "ema_2") == [None, 10.666667, 12.166667, 11.777778, 11.833333]


def test_rolling_smoothing_uses_previous_n_rows(spark):
    out = smooth_rolling(bars_frame(spark, [10, 11, 13, 12, 12]), ["ticker"], "close",
                         periods=[2])
    assert column(out, "ema_2") == [None, 10.666667, 12.166667, 12.0, 12.166667]


@pytest.mark.parametrize("wild", [1e15, float("nan")])
def test_history_forgets_a_wild_close(spark, wild):
    closes = [10.0 + k % 7 for k in range(120)]
    rows = rolling_price_stats(bars_frame(spark, [wild, *closes]))
    got = column(rows, "average_price_20d")[-1], column(rows, "average_price_50d")[-1]
    assert got == (pytest.approx(sum(closes[-20:]) / 20), pytest.approx(sum(closes[-50:]) / 50))


def test_rsi_simple_means(spark):
    assert column(rsi(bars_frame(spark, [10, 11, 13, 12, 12])), "rsi") == \
        [None, None, None, 75.0, 75.0]
    assert column(rsi(bars_frame(spark, [12, 11, 10])), "rsi") == [None, 0.0, 0.0]


def test_snapshot_ema_equals_per_bar_history(spark):
    closes = [float(100 + (i * 7) % 13) for i in range(260)]
    bars = bars_frame(spark, closes)
    per_bar = stock.stock_ema(bars).where(F.col("tradingdate") == F.lit(D)).first()
    snap = stock_snapshot(bars, D).first()
    for n in (5, 12, 15, 20, 26, 50, 200):
        assert snap[f"ema_{n}"] == pytest.approx(per_bar[f"ema_{n}"], rel=1e-12)
    history_rsi = rsi(bars).orderBy("tradingdate").collect()[-1]["rsi"]
    assert snap["rsi"] == pytest.approx(history_rsi, rel=1e-12)


def test_five_bars_give_zero_five_day_performance(spark):
    snap = stock_snapshot(bars_frame(spark, [10, 11, 12, 13, 14]), D).first()
    assert snap["stock_perfomance_5d"] == 0.0


def test_equal_closes_fallbacks(spark):
    snap = stock.with_signals(stock_snapshot(bars_frame(spark, [50.0] * 10), D)).first()
    assert snap["accumulate_point"] == 0.0
    series = bars_frame(spark, [50.0] * 10).select(
        F.lit("9999").alias("icbcode"), "tradingdate", F.col("close").alias("closeindex"))
    ind = industry_snapshot(series, D)
    assert ind.select(*industry_signal_columns()).first()["accumulate_point"] is None


@pytest.mark.parametrize("n, stock_expected, industry_expected", [(200, 0.0, -2.0)])
def test_short_history_fallbacks(spark, n, stock_expected, industry_expected):
    closes = [float(100 + (i % 7)) for i in range(n)]
    snap = stock.with_signals(stock_snapshot(bars_frame(spark, closes, volume=10 ** 6), D)).first()
    assert snap["barindex"] == 200 and snap["cash_flow"] == stock_expected
    series = bars_frame(spark, closes).select(
        F.lit("9999").alias("icbcode"), "tradingdate", F.col("close").alias("closeindex"))
    ind = industry_snapshot(series, D).select(*industry_signal_columns()).first()
    assert ind["cash_flow"] == industry_expected
    longer = stock.with_signals(stock_snapshot(
        bars_frame(spark, closes + [101.0], volume=10 ** 6), D)).first()
    assert longer["cash_flow"] != 0.0


def test_thin_volume_gives_momentum_sentinel(spark):
    snap = stock.with_signals(stock_snapshot(bars_frame(spark, [10.0] * 30, volume=500), D))
    row = snap.first()
    assert row["total_volume_20d"] == 10000 and row["cash_flow_momentum"] == -999.0


def test_no_bar_on_business_date(spark):
    closes = [float(100 + (i * 3) % 11) for i in range(300)]
    snap = stock.with_signals(stock_snapshot(
        bars_frame(spark, closes, end=D - DAY, volume=10 ** 6), D)).first()
    assert snap["uptrend"] == 0.0
    assert snap["accumulate_point"] is None
    assert snap["cash_flow"] is None and snap["cash_flow_momentum"] is None


def test_money_flow_example(spark):
    rows = [("AAA", D - DAY * i, "HOSE", 0.0, float(h), float(lo), float(c), v)
            for i, (h, lo, c, v) in enumerate(
        [(12, 10, 12, 100), (12, 10, 10.5, 200), (11, 11, 11, 100), (14, 10, 13, 100)])]
    quotes = spark.createDataFrame(rows, "ticker string, tradingdate date, exchange string, "
                                         "open double, high double, low double, close double, "
                                         "volume bigint")
    out = money_flow(quotes).first()
    assert out["money_flow"] == pytest.approx(0.1) and out["total_volume"] == 500


def test_money_flow_spans_exchange_move(spark):
    rows = []
    for i in range(60):
        ex = "HNX" if i < 20 else "HOSE"
        rows.append(("AAA", D - DAY * i, ex, 0.0, 12.0, 10.0, 11.5, 100))
    quotes = spark.createDataFrame(rows, "ticker string, tradingdate date, exchange string, "
                                         "open double, high double, low double, close double, "
                                         "volume bigint")
    out = money_flow(quotes).collect()
    assert len(out) == 1 and out[0]["total_volume"] == 5000 and out[0]["bars"] == 60


def _statements(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_balance_growth_across_missing_year(spark):
    bal = _statements(spark, BALANCE_SHEETS, [
        ("AAA", 2021, 1, 1, 100.0, 1.0, 10.0), ("AAA", 2023, 1, 1, 150.0, 1.0, 10.0)])
    row = fundamentals.balance_growth(bal).first()
    assert row["total_assets_growth"] == pytest.approx(50.0)
    assert row["paid_in_capital_growth"] == 0.0


def test_clipped_growth_points(spark):
    pairs = [(130.0, 100.0), (115.0, 100.0), (90.0, 100.0), (50.0, -100.0), (-50.0, -100.0),
             (10.0, 0.0), (-10.0, 0.0), (10.0, None)]
    df = spark.createDataFrame(pairs, "cur double, prior double")
    pts = [r[0] for r in df.select(growth_points(f"({clipped_growth_sql('cur', 'prior')})")
                                   ).collect()]
    # 115/100 - 1 is just under 0.15 in doubles, so it earns 2 points.
    assert pts == [4, 2, 0, 4, 4, None, 0, None]


def test_growth_score_grade(spark):
    inc_rows, bal_rows = [], []
    for year, v in ((2023, 100.0), (2024, 140.0)):
        inc_rows.append(("AAA", year, 1, "CT", 1, v, v, v, v, None, None, None, None))
    bal_rows.append(("AAA", 2023, 1, 1, 100.0, 1.0, 100.0))
    bal_rows.append(("AAA", 2024, 1, 1, 120.0, 1.0, 120.0))
    inc = _statements(spark, INCOME_STATEMENTS, inc_rows)
    bal = _statements(spark, BALANCE_SHEETS, bal_rows)
    row = fundamentals.growth_score(inc, bal).first()
    # Points 4, 4, 4 for the income lines, 3 for assets and 3 (twice) for capital.
    assert row["growth"] == pytest.approx(3.5) and row["growth_grade"] == "B"


def test_fair_value_zones(spark):
    close = spark.createDataFrame([("AAA", 300000.0), ("BBB", 100000.0), ("CCC", 5.0)],
                                  "ticker string, close double")
    mult = spark.createDataFrame([("AAA", "CT", 10.0, None), ("BBB", "CT", 10.0, None)],
                                 "ticker string, comtypecode string, average_pe_12m double, "
                                 "average_pb_12m double")
    ratios = spark.createDataFrame([("AAA", 20000.0), ("BBB", 20000.0)],
                                   "ticker string, book_value double")
    out = {r["ticker"]: r for r in valuation.fair_value_zones(close, mult, ratios).collect()}
    a = out["AAA"]
    assert [a[c] for c in ("stock_valuation", "buy_zone", "attractive_zone", "tracking_zone",
                           "sell_zone")] == pytest.approx([200, 160, 200, 240, 360])
    assert out["BBB"]["sell_zone"] == pytest.approx(300)
    assert out["CCC"]["stock_valuation"] is None and out["CCC"]["sell_zone"] is None


def test_band_points(spark):
    df = spark.createDataFrame([(x,) for x in (6.0, 8.0, 10.0, 12.0, 13.0, None)], "x double")
    pts = [r[0] for r in df.select(band_points("x", "10.0D", "2.0D")).collect()]
    assert pts == [4, 3, 2, 1, 0, 0]


def test_value_score_single_row_and_constant_series(spark):
    rows = [("ONE", D, 1.0, 1.0, 1.0, 1.0, 1.0, 12.0, 2.0, 1.0)]
    rows += [("CON", D - DAY * i, 1.0, 1.0, 1.0, 1.0, 1.0, 12.0, 2.0, 1.0) for i in range(5)]
    ratios = spark.createDataFrame(rows, "ticker string, tradingdate date, rtd3 double, "
                                         "rtd5 double, rtd7 double, rtd11 double, rtd14 double, "
                                         "rtd21 double, rtd25 double, rtd30 double")
    out = {r["ticker"]: r for r in valuation.value_score(ratios).collect()}
    assert out["ONE"]["value"] == 0.0 and out["ONE"]["value_grade"] == "D"
    assert out["CON"]["value"] == 4.0 and out["CON"]["value_grade"] == "A"


def distributed_ranks(*args, **kwargs):
    return ascending_ranks(*args, buckets=4, **kwargs)


@pytest.mark.parametrize("ranker", [ascending_ranks, distributed_ranks, approx_ascending_ranks])
def test_rank_with_nulls_and_ties(spark, ranker):
    df = spark.createDataFrame([("A", None), ("B", 5.0), ("C", 5.0), ("D", 9.0)],
                               "ticker string, x double")
    out = ranker(df, ["ticker"], ["x"], suffix="_pos", size_col="n")
    scores = {r["ticker"]: 100.0 * r["x_pos"] / r["n"] for r in out.collect()}
    # Approximate ranks may be off by one point on the 100 scale.
    tolerance = 1.0 if ranker is approx_ascending_ranks else 0
    assert scores == pytest.approx({"A": 25.0, "B": 50.0, "C": 50.0, "D": 100.0},
                                   abs=tolerance)
    assert scores["B"] == scores["C"]


def test_rank_of_hot_value(spark):
    rows = [(f"T{i:04d}", 0.0 if i % 3 == 0 else float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "ticker string, x double")
    out = {r["ticker"]: r["x_pos"] for r in
           ascending_ranks(df, ["ticker"], ["x"], suffix="_pos", buckets=16).collect()}
    values = dict(rows)
    for t, v in list(values.items())[:50]:
        assert out[t] == 1 + sum(1 for u in values.values() if u < v)


def test_grades(spark):
    df = spark.createDataFrame([(x,) for x in (3.6, 3.5, 2.5, 1.5, 1.0, None)], "s double")
    assert [r[0] for r in df.select(letter_grade("s")).collect()] == \
        ["A", "B", "C", "D", "D", None]
    m = spark.createDataFrame([(x,) for x in (10.00045, 10.0, 9.0, 8.5, 7.0, 6.9, None)], "s double")
    assert [r[0] for r in m.select(momentum_grade("s")).collect()] == \
        ["N/A", "A", "A", "B", "C", "D", "N/A"]
    r = spark.createDataFrame([(x,) for x in (8.0, 6.5, 5.0, 0.0, None)], "s double")
    assert [r_[0] for r_ in r.select(rating_grade("s")).collect()] == ["A", "B", "C", "D", "N/A"]


def test_momentum_examples(spark):
    def one(rsi_value):
        # A single ticker ranks 1 of 1: rank score 10.
        snap = spark.createDataFrame(
            [("AAA", 1.0, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, rsi_value)],
            "ticker string, ema_5 double, barindex long, total_volume_20d long, ema_15 double, "
            "ema_20 double, ema_50 double, ema_200 double, stddev_close_10d double, "
            "closeprice double, rsi double")
        flows = spark.createDataFrame([("AAA", 0.2)], "ticker string, money_flow double")
        return rating.momentum_score(snap, flows).first()

    r85, r86, rnull = one(85.0), one(86.0), one(None)
    assert r85["cfm_rank_score"] == 10.0
    assert r85["momentum"] == pytest.approx(10.00045) and r85["momentum_grade"] == "N/A"
    assert r86["momentum"] == pytest.approx(9.0) and r86["momentum_grade"] == "A"
    assert rnull["momentum"] is None and rnull["momentum_grade"] == "N/A"


def test_composite_example(spark):
    growth = spark.createDataFrame([(t, g, "C") for t, g in
                                    (("A", 1.0), ("B", 2.0), ("C", 3.0))],
                                   "ticker string, growth double, growth_grade string")
    value = spark.createDataFrame([(t, 2.0, "C") for t in "ABC"],
                                  "ticker string, value double, value_grade string")
    mom = spark.createDataFrame([(t, 8.5, "B") for t in "ABC"],
                                "ticker string, momentum double, momentum_grade string")
    quoted = spark.createDataFrame([(4,)], "quoted_tickers long")
    out = {r["ticker"]: r for r in
           rating.composite_rating(growth, value, mom, quoted, D, D).collect()}
    assert out["C"]["dsc_rating"] == pytest.approx(8.0) and out["C"]["rating_grade"] == "A"
    assert len({r["id"] for r in out.values()}) == 3


def test_growth_bases(spark):
    inc_rows, bal_rows = [], []
    for t, values in (("XXX", (100.0, 120.0)), ("YYY", (1000.0, 900.0))):
        for year, v in zip((2023, 2024), values):
            inc_rows.append((t, year, 1, "CT", 1, v, v, v, v, None, None, None, None))
            bal_rows.append((t, year, 1, 1, v, v, v))
    inc = _statements(spark, INCOME_STATEMENTS, inc_rows)
    bal = _statements(spark, BALANCE_SHEETS, bal_rows)
    orgs = spark.createDataFrame([("XXX", "x", "CT", "2333", "HOSE", None),
                                  ("YYY", "y", "CT", "2333", "HOSE", None)],
                                 "ticker string, organname string, comtypecode string, "
                                 "icbcode string, comgroupcode string, listingdate date")
    icb = spark.createDataFrame([("2333", "n", 4, "2000/2300/2330/2333", "a/b/c/d")],
                                "icbcode string, icbname string, icblevel int, "
                                "icbcodepath string, icbnamepath string")
    for basis in ("yoy", "qoq"):
        out = fundamentals.stock_growth(inc, bal, orgs, icb, basis=basis)
        got = {(r["ticker"], r["yearreport"]): approx(r["netsale"]) for r in out.collect()}
        assert got == {("XXX", 2023): 0.0, ("XXX", 2024): 0.2,
                       ("YYY", 2023): 0.0, ("YYY", 2024): -0.1}
        assert {r["icbcode"] for r in out.collect()} == {"2300"}
