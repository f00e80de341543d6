"""Industry results: smoothed index, signals, peer ranks and the overview.

Industry frames are keyed by the industry tree, a fixed dimension of a few
dozen codes, so ranking among peers of one level uses a plain window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.operators.indicators import (
    industry_signal_columns,
    industry_snapshot,
    smooth_rolling,
)
from equitylens.operators.ranking import peer_ranks, scaled
from equitylens.operators.valuation import latest_industry_ratios
from equitylens.plans.stock import EMA_COLUMNS, one_row
from equitylens.settings import ALL_MARKETS
from equitylens.sources.conform import industry_series


def industry_ema(indexes: DataFrame, industries: DataFrame,
                 group: str = ALL_MARKETS) -> DataFrame:
    """Seven smoothed index columns per industry and day (all dates), each
    blending the close with the mean of the N closes just before it."""
    named = industry_series(indexes, group).join(
        industries.select("icbcode", "icbname"), "icbcode", "inner")
    return smooth_rolling(named, ["icbcode"], "closeindex").select(
        "icbcode", "icbname", "tradingdate", "closeindex", *EMA_COLUMNS)


def industry_signals(indexes: DataFrame, industries: DataFrame, as_of: dt.date,
                     group: str = ALL_MARKETS) -> DataFrame:
    """Index statistics and signals of every industry with a row exactly on
    ``as_of`` (and a row in the industry tree), with industry fallbacks."""
    snap = industry_snapshot(industry_series(indexes, group), as_of).join(
        industries.select("icbcode", "icbname", "icblevel"), "icbcode", "inner")
    return snap.select(
        "icbcode", "icbname", "closeindex", "average_index_10d", "stddev_close_index",
        "barindex", *industry_signal_columns(), "icblevel", *EMA_COLUMNS)


def level2_total(industries: DataFrame) -> DataFrame:
    """One-row count of level-2 industries (the peer-rank denominator)."""
    return industries.agg(F.count(F.when(F.col("icblevel") == 2, 1)).alias("total"))


PEER_SCORES = (
    ("average_index_10d", "liquidity"),
    ("marcap", "marcap_rank"),
    ("uptrend", "uptrend_rank"),
    ("accumulate_point", "accumulate_rank"),
    ("cash_flow", "cash_flow_rank"),
)


def industry_peer_ranks(signals: DataFrame, ratios: DataFrame, industries: DataFrame,
                        scale: float = 10.0) -> DataFrame:
    """Rank scores among industries of the same level, filled for level 2 only.

    ``ratios`` is ``latest_industry_ratios``.  The denominator counts every
    level-2 industry of the tree, including those with no row on the date.
    """
    joined = signals.join(ratios.drop("ratio_date"), "icbcode", "left")
    ranked = peer_ranks(joined, ["icblevel"], [v for v, _ in PEER_SCORES], suffix="_pos")
    scored = ranked.crossJoin(one_row(level2_total(industries)))
    level2 = F.col("icblevel") == 2
    cols = [F.when(level2, scaled(f"{v}_pos", "total", scale)).alias(name)
            for v, name in PEER_SCORES]
    return scored.select("*", *cols).select(
        "*", ((F.col("accumulate_rank") + F.col("uptrend_rank")) / 2.0).alias("buy_point"))


def industry_overview(indexes: DataFrame, industry_ratios: DataFrame,
                      industries: DataFrame, as_of: dt.date,
                      now: dt.datetime | None = None) -> DataFrame:
    """The daily per-industry overview snapshot for ``as_of``.

    Index trend, accumulation and cash flow, the latest all-market ratios and
    peer rank scores.  ``open_index`` and ``close_index`` are NULL placeholders
    of the published table; ``now`` fixes the audit times (default: the
    query's current timestamp).
    """
    signals = industry_signals(indexes, industries, as_of)
    ratios = latest_industry_ratios(industry_ratios, as_of)
    scored = industry_peer_ranks(signals, ratios, industries)
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    placeholder = F.lit(None).cast("decimal(38,18)")
    return scored.select(
        "icbcode", "icbname", placeholder.alias("open_index"), placeholder.alias("close_index"),
        "average_index_10d", stamp.alias("createdate"), stamp.alias("updatedate"),
        F.lit(as_of).alias("tradingdate"), "uptrend", "liquidity", "marcap", "buy_point",
        "marcap_rank", "accumulate_point", "uptrend_rank", "cash_flow", "cash_flow_rank",
        "pe", "pb", "dividend_yield", "ev_ebitda", "icblevel",
    )
