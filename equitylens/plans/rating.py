"""Stock rating: growth, value and momentum scores, a composite rating ranked
across the market, and letter grades on four scales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.columns import momentum_grade, rating_grade
from equitylens.operators.indicators import money_flow
from equitylens.operators.ranking import ascending_ranks, scaled
from equitylens.plans.stock import one_row, with_signals
from equitylens.settings import checkpointed
from equitylens.sources.conform import exchange_quotes


def chaikin_money_flow(feeds: dict[str, DataFrame], as_of: dt.date,
                       window_rows: int = 50) -> DataFrame:
    """Money flow per ticker over its newest quotes of all feeds through ``as_of``."""
    return money_flow(exchange_quotes(feeds, as_of), window_rows)


def quoted_universe(feeds: dict[str, DataFrame], as_of: dt.date,
                    name: str = "quoted_tickers") -> DataFrame:
    """One-row count of distinct tickers with an active quote through ``as_of``
    in any feed."""
    tickers = None
    for df in feeds.values():
        part = df.where((F.col("status") == 1) & (F.col("tradingdate") <= F.lit(as_of))
                        ).select("ticker")
        tickers = part if tickers is None else tickers.unionByName(part)
    return tickers.distinct().agg(F.count(F.lit(1)).alias(name))


# Momentum weights: rank score, RSI points (none above the RSI cap) and a
# point for money flow above the threshold.
RANK_WEIGHT, RSI_WEIGHT, RSI_CAP, FLOW_THRESHOLD = 0.8, 0.01177, 85.0, 0.1


def momentum_frame(snapshot: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per ticker with a bar through the business date: its
    cash-flow momentum and latest RSI, and money flow where it has quotes."""
    sig = with_signals(snapshot).select("ticker", "cash_flow_momentum", "rsi")
    return sig.join(flows.select("ticker", "money_flow", F.lit(True).alias("_quoted")),
                    "ticker", "left")


def with_momentum(ranked: DataFrame, cfm: F.Column | None = None) -> DataFrame:
    """Momentum from a ``momentum_frame`` and ``cfm``, the cash-flow-momentum rank
    score over every ticker (default: from ``cash_flow_momentum_pos`` and ``universe``)."""
    rsi_points = F.when(F.col("rsi") > RSI_CAP, F.lit(0.0)).otherwise(
        F.lit(RSI_WEIGHT) * F.col("rsi"))
    flow_point = F.when(F.col("money_flow") > FLOW_THRESHOLD, F.lit(1.0)).otherwise(F.lit(0.0))
    cfm = scaled("cash_flow_momentum_pos", "universe", 10) if cfm is None else cfm
    momentum = F.when(F.col("rsi").isNotNull(),
                      F.lit(RANK_WEIGHT) * cfm + rsi_points + flow_point)
    return ranked.select("*", cfm.alias("cfm_rank_score"), momentum.alias("momentum")
                         ).withColumn("momentum_grade", momentum_grade("momentum"))


def rank_momentum(frame: DataFrame, materialize: bool = True) -> DataFrame:
    ranked = ascending_ranks(frame, ["ticker"], ["cash_flow_momentum"], suffix="_pos",
                             size_col="universe", materialize=materialize)
    return with_momentum(ranked)


def momentum_score(snapshot: DataFrame, flows: DataFrame) -> DataFrame:
    """Momentum per ticker on the business date.

    ``snapshot`` is ``stock_snapshot`` for the date (signals and the latest
    RSI); ``flows`` is ``chaikin_money_flow``.  The cash-flow-momentum rank
    score is taken over every snapshot ticker; rows are the tickers present in
    both inputs.  NULL RSI gives NULL momentum.
    """
    scored = rank_momentum(momentum_frame(snapshot, flows))
    return scored.where(F.col("_quoted")).select(
        "ticker", "cfm_rank_score", "rsi", "money_flow", "momentum", "momentum_grade")


def rating_id(as_of: dt.date) -> F.Column:
    """Row id derived from (ticker, business date): equal on every rerun."""
    return F.xxhash64(F.col("ticker"), F.lit(as_of))


def _composite_columns(ranked: DataFrame, as_of: dt.date, today: dt.date | None) -> DataFrame:
    dsc = (scaled("growth_pos", "universe", 10) + F.col("momentum")) / 2.0
    created = F.lit(today) if today is not None else F.current_date()
    return ranked.select("*", dsc.alias("dsc_rating")).select(
        rating_id(as_of).alias("id"), "ticker", F.lit(as_of).alias("tradingdate"),
        "growth", "value", "momentum", "dsc_rating",
        "growth_grade", "value_grade", "momentum_grade",
        rating_grade("dsc_rating").alias("rating_grade"),
        created.cast("date").alias("date_create"),
    )


def composite_rating(growth: DataFrame, value: DataFrame, momentum: DataFrame,
                     quoted: DataFrame, as_of: dt.date,
                     today: dt.date | None = None) -> DataFrame:
    """Final rating: ``(10 * rank(growth) / n + momentum) / 2``.

    Rows are tickers with a non-null growth score that also have a value and a
    momentum score; ``rank`` is taken among those rows and ``n`` (``quoted``,
    one row) counts every ticker quoted through the date.  The value score is
    reported but not used.
    """
    rows = (growth.where(F.col("growth").isNotNull()).select("ticker", "growth", "growth_grade")
            .join(value.select("ticker", "value", "value_grade"), "ticker", "inner")
            .join(momentum.select("ticker", "momentum", "momentum_grade"), "ticker", "inner"))
    n = quoted.select(F.col(quoted.columns[0]).alias("universe"))
    ranked = ascending_ranks(rows, ["ticker"], ["growth"], suffix="_pos", size_col="_rows")
    return _composite_columns(ranked.crossJoin(one_row(n)), as_of, today)


def rating_from_overview(overview: DataFrame, snapshot: DataFrame, flows: DataFrame,
                         growth: DataFrame, value: DataFrame, quoted: DataFrame, as_of: dt.date,
                         today: dt.date | None = None) -> DataFrame:
    """``composite_rating`` that takes the cash-flow-momentum rank score from the
    published overview of the same date instead of ranking the market again."""
    frame = (overview.select("ticker", "cash_flow_momentum_rank")
             .join(snapshot.select("ticker", "rsi"), "ticker")
             .join(flows.select("ticker", "money_flow"), "ticker"))
    momentum = with_momentum(frame, F.col("cash_flow_momentum_rank"))
    return composite_rating(growth, value, momentum, quoted, as_of, today)


def rating_from_snapshot(snapshot: DataFrame, flows: DataFrame, growth: DataFrame,
                         value: DataFrame, quoted: DataFrame, as_of: dt.date,
                         today: dt.date | None = None) -> DataFrame:
    """``composite_rating`` computed from its inputs in one materialised frame.

    Every input branch (price snapshot, money flow, growth and value scores,
    quoted universe) is evaluated in one job, then both ranks (cash-flow
    momentum over every priced ticker, growth over the rated rows) are read off
    that frame.  Equal to ``composite_rating(growth, value,
    momentum_score(snapshot, flows), quoted, ...)``.
    """
    n = quoted.select(F.col(quoted.columns[0]).alias("_quoted_n"))
    frame = (momentum_frame(snapshot, flows)
             .join(growth.select("ticker", "growth", "growth_grade"), "ticker", "left")
             .join(value.select("ticker", "value", "value_grade",
                                F.lit(True).alias("_valued")), "ticker", "left")
             .crossJoin(one_row(n)))
    scored = rank_momentum(checkpointed(frame), materialize=False)
    eligible = (F.coalesce(F.col("_quoted"), F.lit(False)) & F.col("growth").isNotNull()
                & F.coalesce(F.col("_valued"), F.lit(False)))
    staged = scored.drop("universe").withColumn("_rated", eligible)
    ranked = ascending_ranks(staged, ["ticker"], ["growth"], groups=["_rated"], suffix="_pos",
                             size_col="_rows")
    rated = ranked.where(F.col("_rated")).withColumnRenamed("_quoted_n", "universe")
    return _composite_columns(rated, as_of, today)


def stock_rating(rating: DataFrame) -> DataFrame:
    """The composite rating under the published serving table's column names; its
    date is a timestamp there, midnight in the session's time zone."""
    return rating.select(
        "id", "ticker", "date_create", "growth", "value", "momentum", "dsc_rating",
        F.col("growth_grade").alias("growth_ranking"),
        F.col("momentum_grade").alias("momentum_ranking"),
        F.col("value_grade").alias("value_ranking"),
        F.col("rating_grade").alias("dsc_rating_ranking"),
        F.col("tradingdate").cast("timestamp").alias("tradingdate"),
    )
