"""Stock results: smoothed prices, RSI, trailing statistics, signals, market
rank scores, fair value and the daily overview snapshot.

A business-date snapshot starts from ``stock_snapshot`` (one window and one
aggregate over the bars through the date); every per-ticker result below
derives from that frame, so a refresh scans and sorts the bars once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.operators.indicators import (
    rsi,
    smooth_expanding,
    stock_signal_columns,
    stock_snapshot,
)
from equitylens.operators.ranking import approx_ascending_ranks, ascending_ranks, scaled
from equitylens.operators.valuation import (
    fair_value_zones,
    latest_stock_ratios,
    sector_multiple,
    with_zones,
)
from equitylens.settings import EMA_PERIODS

EMA_COLUMNS = tuple(f"ema_{n}" for n in EMA_PERIODS)


def one_row(df: DataFrame) -> DataFrame:
    """Marks a frame known to hold exactly one row (a global aggregate) for a
    broadcast: its size is fixed whatever the data."""
    return F.broadcast(df)


def stock_ema(bars: DataFrame) -> DataFrame:
    """Seven smoothed closes for every bar (all history, no business date)."""
    return smooth_expanding(bars).select(
        "ticker", "tradingdate", F.col("close").alias("closeprice"), *EMA_COLUMNS)


def stock_rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Fourteen-bar RSI for every bar (all history, no business date)."""
    return rsi(bars, n=n).select(
        "ticker", "tradingdate", F.col("close").alias("closeprice"), "rsi")


def stock_indicators(bars: DataFrame) -> DataFrame:
    """Smoothed closes and RSI of every bar on one partitioning and sort."""
    return rsi(smooth_expanding(bars)).select(
        "ticker", "tradingdate", F.col("close").alias("closeprice"), *EMA_COLUMNS, "rsi")


TRAILING_COLUMNS = (
    "ticker", "closeprice", "openprice", "volume", "perfomance_6", "perfomance_21",
    "perfomance_120", "perfomance_240", "stock_perfomance_5d", "average_price_10d",
    "stddev_close_10d", "average_price_20d", "average_price_50d", "average_volume_20d",
    "average_volume_50d", "total_volume_20d", "barindex",
)


def with_signals(snapshot: DataFrame) -> DataFrame:
    """Adds trend, accumulation and cash-flow signals to a ``stock_snapshot``."""
    return snapshot.select("*", *stock_signal_columns())


def trailing_price_stats(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*TRAILING_COLUMNS)


def stock_signals(snapshot: DataFrame) -> DataFrame:
    return with_signals(snapshot).select(
        "ticker", "ema_5", "ema_15", "ema_20", "ema_50", "ema_200",
        "accumulate_point", "uptrend", "cash_flow", "cash_flow_momentum")


def stock_rsi_as_of(snapshot: DataFrame) -> DataFrame:
    """Each ticker's RSI on its newest bar at or before the business date."""
    return snapshot.select("ticker", F.col("last_date").alias("tradingdate"), "rsi")


# Ranked column -> (published score name, scale).
MARKET_SCORES = (
    ("average_price_10d", "liquidity", 100),
    ("marcap", "marcap_rank", 100),
    ("uptrend", "uptrend_rank", 100),
    ("accumulate_point", "accumulate_rank", 100),
    ("cash_flow", "cash_flow_rank", 10),
    ("cash_flow_momentum", "cash_flow_momentum_rank", 10),
)


def universe_size(df: DataFrame, name: str = "v_total_stock") -> DataFrame:
    """One-row frame counting the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def market_rank_inputs(signals: DataFrame, latest_ratios: DataFrame) -> DataFrame:
    """The ranked values of every ticker with a bar through the business date:
    mean price, market cap (NULL without ratios) and the four signals."""
    return signals.select(
        "ticker", "average_price_10d", "uptrend", "accumulate_point", "cash_flow",
        "cash_flow_momentum",
    ).join(latest_ratios.select("ticker", "marcap"), "ticker", "left")


def market_rank_scores(inputs: DataFrame, approximate: bool = False,
                       groups: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rank scores against the whole market: ``scale * rank / n``.

    ``rank`` is 1 + the number of tickers with a strictly smaller value (NULL
    smallest); ``n`` counts every ticker of ``inputs``.  Ranks are computed
    without a single-task window (``ascending_ranks``); ``approximate=True``
    reads them off quantile sketches instead, within 1% of the scale.
    ``groups`` ranks separately per group (for example per snapshot date).  Returns
    ``inputs``' columns, the scores, the raw ranks (``<value>_pos``) and
    ``universe``.
    """
    values = [v for v, _, _ in MARKET_SCORES]
    rank_fn = approx_ascending_ranks if approximate else ascending_ranks
    ranked = rank_fn(inputs, ["ticker"], values, groups=list(groups), suffix="_pos",
                     size_col="universe")
    scored = ranked.select("*", *[scaled(F.col(f"{v}_pos"), F.col("universe"), s).alias(name)
                                  for v, name, s in MARKET_SCORES])
    return scored.select(
        "*", ((F.col("accumulate_rank") + F.col("uptrend_rank")) / 2.0).alias("buy_point"))


def fair_value(snapshot: DataFrame, ratios: DataFrame, organizations: DataFrame,
               as_of: dt.date) -> DataFrame:
    """Fair value and price zones of every ticker with a bar through ``as_of``."""
    last_close = snapshot.select("ticker", F.col("closeprice").alias("close"))
    return fair_value_zones(last_close, sector_multiple(ratios, organizations, as_of),
                            latest_stock_ratios(ratios, as_of))


def stock_overview(bars: DataFrame, ratios: DataFrame, organizations: DataFrame,
                   balance_growth: DataFrame, as_of: dt.date,
                   snapshot: DataFrame | None = None) -> DataFrame:
    """The daily per-ticker overview snapshot for ``as_of``.

    Trailing price statistics, smoothed-price signals, the latest ratios,
    sector multiples, fair-value zones, balance growth and six market rank
    scores, one row per ticker with a bar through ``as_of``.  Column names
    follow the published serving table: ``perfomance_N`` are closes N - 1 bars
    back, ``liquidity`` ranks the mean price, ``peg`` divides P/E by EPS.
    """
    snap = with_signals(snapshot if snapshot is not None else stock_snapshot(bars, as_of))
    ratios_now = latest_stock_ratios(ratios, as_of).drop("ratio_date")
    multiples = sector_multiple(ratios, organizations, as_of)
    joined = (snap.withColumn("close", F.col("closeprice"))
              .join(ratios_now, "ticker", "left")
              .join(multiples, "ticker", "left")
              .join(balance_growth.select("ticker", "total_assets_growth",
                                          "paid_in_capital_growth"), "ticker", "left"))
    base = market_rank_scores(with_zones(joined))
    return base.select(
        "openprice", F.col("volume").alias("totalmatchvolume"), "ticker", "closeprice",
        "perfomance_6", "perfomance_21", "perfomance_120", "perfomance_240",
        "stock_perfomance_5d", "average_price_10d",
        F.col("stddev_close_10d").alias("v_stddev_close_price"),
        "average_price_20d", "average_volume_20d", "average_price_50d", "average_volume_50d",
        "accumulate_point", "barindex", "uptrend", "cash_flow", "cash_flow_momentum",
        "marcap", "outstanding_shares", "free_float", "eps", "pe", "pb", "ev_ebitda",
        "book_value", "average_pe_12m", "average_pb_12m", "stock_valuation", "buy_zone",
        "attractive_zone", "tracking_zone", "sell_zone", "total_assets_growth",
        "paid_in_capital_growth", "peg",
        F.col("uptrend_pos").cast("int").alias("uptrend_rank_tmp"),
        F.col("marcap_pos").cast("int").alias("marcap_rank_tmp"),
        F.col("average_price_10d_pos").cast("int").alias("average_price_10d_rank_tmp"),
        F.col("accumulate_point_pos").cast("int").alias("accumulate_point_rank_tmp"),
        F.col("cash_flow_momentum_pos").cast("int").alias("cash_flow_momentum_rank_tmp"),
        F.col("cash_flow_pos").cast("int").alias("cash_flow_rank_tmp"),
        F.col("universe").alias("v_total_stock"),
        "liquidity", "marcap_rank", "buy_point", "uptrend_rank", "cash_flow_rank",
        "cash_flow_momentum_rank",
        F.lit(as_of).alias("tradingdate"),
    )
