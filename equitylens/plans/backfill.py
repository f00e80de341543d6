"""Snapshots for many business dates in one run.

A single-date snapshot reads each key's newest rows at or before the date.
Here every trailing statistic is computed once per row with rolling window
frames ("as of this row"), each row is given the range of dates it stays the
newest (from its date to the day before the key's next row), and the rows are
spread over the snapshot dates inside that range.  Each snapshot date then
holds exactly what a single-date run computes, ranks are taken per date, and
the history is scanned and sorted once however many dates are rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import momentum_grade, rating_grade
from equitylens.operators import fundamentals, valuation
from equitylens.operators.indicators import (
    blend,
    gain_loss,
    industry_signal_columns,
    rsi_from_means,
    smooth_rolling,
    stock_signal_columns,
)
from equitylens.operators.ranking import ascending_ranks, scaled
from equitylens.operators.series import latest_per_key, newest_rows, recency, spread_over_dates
from equitylens.plans.industry import PEER_SCORES, level2_total
from equitylens.plans.rating import (
    FLOW_THRESHOLD,
    RANK_WEIGHT,
    RSI_CAP,
    RSI_WEIGHT,
    stock_rating,
)
from equitylens.plans.stock import EMA_COLUMNS, market_rank_scores, one_row
from equitylens.settings import ALL_MARKETS, EMA_PERIODS, MAX_LOOKBACK, checkpointed
from equitylens.sources import conform as cf
from equitylens.sources.tables import Inputs

SNAP = "snapshot_date"
#: Bars of the longest mean or total of a snapshot.
LONGEST_FRAME = 50


def snapshot_dates(df: DataFrame, start: dt.date, end: dt.date,
                   date_col: str = "tradingdate") -> DataFrame:
    """Dates in ``[start, end]`` on which ``df`` has a row; bounded by the
    length of the range."""
    return (df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
            .select(F.col(date_col).alias(SNAP)).distinct())


def rows_for_range(df: DataFrame, start: dt.date, end: dt.date, n: int) -> DataFrame:
    """Rows dated in ``[start, end]`` and at least each ticker's newest ``n`` before it:
    all that trailing figures as of those dates read.

    A ticker has at most one row a day, so one limit covers both, and the rows are
    partitioned by ticker already for the windows that follow.
    """
    through = df.where(F.col("tradingdate") <= F.lit(end))
    return newest_rows(through, ["ticker"], ["tradingdate"], n + (end - start).days + 1).drop("rn")


def stock_bar_history(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per bar in the range, everything a snapshot dated on that bar reads, plus
    the day before the ticker's next bar (``valid_until``).

    Windows run over the range and the longest look-back only; the mean of all
    earlier closes starts from a sum and count of those before the range.  The
    newest bars from before it come along, without smoothed closes.
    """
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    base = bars.where(F.col("tradingdate") < F.lit(start)).groupBy("ticker").agg(
        F.sum("close").alias("_sum"), F.count("close").alias("_count"))
    rows = rows_for_range(bars, start, end, MAX_LOOKBACK).join(base, "ticker", "left")

    def last(n: int) -> Window:
        return w.rowsBetween(-(n - 1), 0)

    close = F.col("close")
    gain, loss = gain_loss(close - F.lag("close").over(w))
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.when(F.col("tradingdate") >= F.lit(start), close)
    earlier = F.when(F.col("tradingdate") >= F.lit(start), F.try_divide(
        F.coalesce("_sum", F.lit(0.0)) + F.coalesce(F.sum(inside).over(past), F.lit(0.0)),
        (F.coalesce("_count", F.lit(0)) + F.count(inside).over(past)).cast("double")))
    # Frames are summed anew for each row, so they run over the rows they need only.
    outside = F.lead("tradingdate", LONGEST_FRAME).over(w) < F.lit(start)
    near = rows.select(
        "*",
        F.lag("close", 5).over(w).alias("perfomance_6"),
        F.lag("close", 20).over(w).alias("perfomance_21"),
        F.lag("close", 119).over(w).alias("perfomance_120"),
        F.lag("close", 239).over(w).alias("perfomance_240"),
        F.least(F.row_number().over(w), F.lit(MAX_LOOKBACK)).cast("long").alias("barindex"),
        gain.alias("_gain"), loss.alias("_loss"),
        F.date_sub(F.lead("tradingdate").over(w), 1).alias("valid_until"),
        F.coalesce(outside, F.lit(False)).alias("_outside"),
    ).where(~F.col("_outside"))
    staged = near.select(
        "ticker", "tradingdate",
        F.col("open").alias("openprice"), F.col("close").alias("closeprice"), "volume",
        "perfomance_6", "perfomance_21", "perfomance_120", "perfomance_240",
        F.avg(close).over(last(10)).alias("average_price_10d"),
        F.stddev_samp(close).over(last(10)).alias("stddev_close_10d"),
        F.avg("close").over(last(20)).alias("average_price_20d"),
        F.avg("close").over(last(50)).alias("average_price_50d"),
        F.avg("volume").over(last(20)).alias("average_volume_20d"),
        F.avg("volume").over(last(50)).alias("average_volume_50d"),
        F.sum("volume").over(last(20)).alias("total_volume_20d"),
        "barindex",
        *[blend(close, earlier, n).alias(f"ema_{n}") for n in EMA_PERIODS],
        "_gain", "_loss", "valid_until",
    )
    perf = F.when(F.col("closeprice").isNotNull() & F.col("perfomance_6").isNotNull(),
                  F.lit(100.0) * (F.try_divide(F.col("closeprice"), F.col("perfomance_6")) - 1.0)
                  ).otherwise(F.lit(0.0))
    return staged.select(
        "*", perf.alias("stock_perfomance_5d"),
        rsi_from_means(F.avg("_gain").over(last(14)), F.avg("_loss").over(last(14))).alias("rsi"),
    ).drop("_gain", "_loss")


def stock_state_history(bars: DataFrame, start: dt.date, end: dt.date,
                        dates: DataFrame | None = None) -> DataFrame:
    """One row per (ticker, snapshot date) for every ticker with a bar through
    the date: its newest bar's statistics, smoothed closes only when that bar
    is dated on the snapshot date, and the stock signals.  ``dates`` names the
    snapshot dates (default: all with a bar)."""
    dates = snapshot_dates(bars, start, end) if dates is None else dates
    spread = spread_over_dates(stock_bar_history(bars, start, end), dates, start, end)
    on_day = F.col("tradingdate") == F.col(SNAP)
    emas = [F.when(on_day, F.col(c)).alias(c) for c in EMA_COLUMNS]
    state = spread.select(*[c for c in spread.columns if c not in EMA_COLUMNS], *emas)
    return state.select("*", *stock_signal_columns())


def ratio_history(ratios: DataFrame, organizations: DataFrame, start: dt.date, end: dt.date,
                  dates: DataFrame, rows: int = 240) -> DataFrame:
    """Latest daily ratios and sector multiples as of every snapshot date.

    The multiples average two columns over many rows.  The other columns are read from
    the newest row only, so they are taken from the range's rows and the last one before it.
    """
    keys, day = ["ticker", SNAP], F.col("tradingdate")
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    before = latest_per_key(ratios.where(day < F.lit(start)), ["ticker"], "tradingdate",
                            [c for c, _ in valuation.STOCK_RATIO_NAMES])
    inside = ratios.where(day.between(F.lit(start), F.lit(end))).dropDuplicates(["ticker", "tradingdate"])
    newest = spread_over_dates(before.unionByName(inside.select(*before.columns)).select(
        "ticker", "tradingdate",
        *[F.col(c).alias(n) for c, n in valuation.STOCK_RATIO_NAMES],
        F.try_divide(F.col("rtd21"), F.col("rtd14")).alias("peg"),
        F.date_sub(F.lead("tradingdate").over(w), 1).alias("valid_until"),
    ), dates, start, end).drop("tradingdate", "valid_until")
    multiples = ratios.select("ticker", "tradingdate", "rtd21", "rtd25").dropDuplicates(["ticker", "tradingdate"])
    # A row counts in the means until ``rows`` newer ones exist.
    counted = rows_for_range(multiples, start, end, rows).withColumn(
        "valid_until", F.date_sub(F.lead("tradingdate", rows).over(w), 1))
    means = spread_over_dates(counted, dates, start, end).groupBy(*keys).agg(
        F.avg("rtd21").alias("_pe"), F.avg("rtd25").alias("_pb"))
    spread = newest.join(means, keys).join(organizations.select("ticker", "comtypecode"), "ticker", "left")
    fin = valuation.is_financial(F.col("comtypecode"))
    return spread.select(
        "ticker", SNAP, *[n for _, n in valuation.STOCK_RATIO_NAMES], "peg", "comtypecode",
        F.when(fin, F.lit(None).cast("double")).otherwise(F.col("_pe")).alias("average_pe_12m"),
        F.when(fin, F.col("_pb")).alias("average_pb_12m"),
    )


def stock_states(inputs: Inputs, start: dt.date, end: dt.date) -> DataFrame:
    """The materialised states of ``stock_state_history``, from which both the overview
    and the rating of a range start."""
    # Read several times (dates, earlier closes, newest rows): materialise once what these read.
    bars = checkpointed(cf.bars_as_stored(inputs.stock_prices).select("ticker", "tradingdate", "open", "close", "volume"))
    return checkpointed(stock_state_history(bars, start, end))


def stock_overview_history(inputs: Inputs, start: dt.date, end: dt.date,
                           state: DataFrame | None = None) -> DataFrame:
    """The stock overview for every bar date in ``[start, end]``; each date's
    rows equal a single-date run for that date.  ``state`` holds the range's
    ``stock_states`` if they exist already."""
    state = stock_states(inputs, start, end) if state is None else state
    dates = state.select(SNAP).distinct()
    ratios = ratio_history(inputs.daily_ratios, inputs.organizations, start, end, dates)
    keys = ["ticker", SNAP]
    joined = (state.withColumn("close", F.col("closeprice"))
              .join(ratios, keys, "left")
              .join(fundamentals.balance_growth(inputs.balance_sheets)
                    .select("ticker", "total_assets_growth", "paid_in_capital_growth"),
                    "ticker", "left"))
    full = market_rank_scores(valuation.with_zones(joined), groups=[SNAP])
    return full.select(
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
        F.col(SNAP).alias("tradingdate"),
    )


def liquidity_rank_history(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Market-wide liquidity score (100 * rank of the 10-bar mean price / n)
    of every ticker for every bar date in ``[start, end]``."""
    bars = checkpointed(bars)
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    per_bar = bars.select(
        "ticker", "tradingdate",
        F.avg("close").over(w.rowsBetween(-9, 0)).alias("average_price_10d"),
        F.date_sub(F.lead("tradingdate").over(w), 1).alias("valid_until"),
    )
    state = spread_over_dates(per_bar, snapshot_dates(bars, start, end), start, end).select(
        "ticker", SNAP, "average_price_10d")
    ranked = ascending_ranks(state, ["ticker"], ["average_price_10d"], groups=[SNAP],
                             suffix="_pos", size_col="universe")
    return ranked.select(
        F.col(SNAP).alias("tradingdate"), "ticker", "average_price_10d",
        scaled("average_price_10d_pos", "universe", 100).alias("liquidity"))


def industry_overview_history(inputs: Inputs, start: dt.date, end: dt.date,
                              group: str = ALL_MARKETS) -> DataFrame:
    """The industry overview for every date in ``[start, end]``: each
    industry's row on that date with statistics over its rows up to it."""
    series = cf.industry_series(inputs.industry_indexes, group).join(
        inputs.icb_industries.select("icbcode", "icbname", "icblevel"), "icbcode", "inner")
    w = Window.partitionBy("icbcode").orderBy("tradingdate")
    stats = smooth_rolling(series, ["icbcode"], "closeindex").select(
        "*",
        F.avg("closeindex").over(w.rowsBetween(-9, 0)).alias("average_index_10d"),
        F.stddev_samp("closeindex").over(w.rowsBetween(-9, 0)).alias("stddev_close_index"),
        F.least(F.row_number().over(w), F.lit(MAX_LOOKBACK)).cast("long").alias("barindex"),
    )
    rows = (stats.where(F.col("tradingdate").between(F.lit(start), F.lit(end)))
            .select("*", *industry_signal_columns())
            .withColumnRenamed("tradingdate", SNAP))
    dates = rows.select(SNAP).distinct()
    rw = Window.partitionBy("icbcode").orderBy("tradingdate")
    ratio_rows = (inputs.industry_ratios.where(F.col("comgroupcode") == group)
                  .dropDuplicates(["icbcode", "tradingdate"])
                  .select("icbcode", "tradingdate",
                          *[F.col(c).alias(n) for c, n in valuation.INDUSTRY_RATIO_NAMES],
                          F.date_sub(F.lead("tradingdate").over(rw), 1).alias("valid_until")))
    ratios = spread_over_dates(ratio_rows, dates, start, end).drop("tradingdate", "valid_until")
    joined = rows.join(ratios, ["icbcode", SNAP], "left").crossJoin(
        one_row(level2_total(inputs.icb_industries)))
    # Peer groups are (date, level): each is bounded by the industry tree.
    for v, _ in PEER_SCORES:
        pw = Window.partitionBy(SNAP, "icblevel").orderBy(F.col(v).asc_nulls_first())
        joined = joined.withColumn(f"{v}_pos", F.rank().over(pw))
    level2 = F.col("icblevel") == 2
    scored = joined.select("*", *[
        F.when(level2, scaled(f"{v}_pos", "total", 10)).alias(name) for v, name in PEER_SCORES])
    placeholder = F.lit(None).cast("decimal(38,18)")
    stamp = F.current_timestamp()
    return scored.select(
        "icbcode", "icbname", placeholder.alias("open_index"), placeholder.alias("close_index"),
        "average_index_10d", stamp.alias("createdate"), stamp.alias("updatedate"),
        F.col(SNAP).alias("tradingdate"), "uptrend", "liquidity", "marcap",
        ((F.col("accumulate_rank") + F.col("uptrend_rank")) / 2.0).alias("buy_point"),
        "marcap_rank", "accumulate_point", "uptrend_rank", "cash_flow", "cash_flow_rank",
        "pe", "pb", "dividend_yield", "ev_ebitda", "icblevel",
    )


def money_flow_history(quotes: DataFrame, start: dt.date, end: dt.date, dates: DataFrame,
                       window_rows: int = 50) -> DataFrame:
    """Money flow of every ticker as of every snapshot date, from rolling sums
    over the consolidated quotes (ordered as the single-date cut orders them).

    Needed are the rows of the range, one a day for each exchange at most, and the newest
    ``window_rows`` before it.  Older ones aren't summed, and each task drops what it can
    of them before the shuffle.
    """
    hi, lo, cl, vol = (F.col(c) for c in ("high", "low", "close", "volume"))
    contribution = F.when(
        (hi > lo) & (vol > 0),
        F.coalesce(F.try_divide((cl - lo) - (hi - cl), hi - lo) * vol, F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    flows = quotes.where(F.col("tradingdate") <= F.lit(end)).select(
        "ticker", "tradingdate", "exchange", "volume", contribution.alias("flow"))
    newest_first = [F.col("tradingdate").desc(), F.col("exchange")]
    most = window_rows + len(cf.FEED_TABLES) * ((end - start).days + 1)
    w = recency(["ticker"], newest_first)
    frame = w.rowsBetween(0, window_rows - 1)
    nxt = F.lag("tradingdate").over(w)
    per_row = newest_rows(flows, ["ticker"], newest_first, most).select(
        "ticker", "tradingdate",
        F.sum("volume").over(frame).alias("total_volume"),
        F.sum("flow").over(frame).alias("flow_sum"),
        (nxt.isNull() | (nxt != F.col("tradingdate"))).alias("_last_of_day"),
        F.date_sub(nxt, 1).alias("valid_until"),
    ).where(F.col("_last_of_day"))
    spread = spread_over_dates(per_row, dates, start, end)
    return spread.select(
        "ticker", SNAP,
        F.when(F.col("total_volume") > 0, F.try_divide(F.col("flow_sum"),
                                                       F.col("total_volume").cast("double")))
        .otherwise(F.lit(0.0)).alias("money_flow"))


def quoted_universe_history(quotes: DataFrame, start: dt.date, end: dt.date,
                            dates: DataFrame) -> DataFrame:
    """Per snapshot date, the number of tickers quoted (actively) by then."""
    firsts = quotes.groupBy("ticker").agg(F.min("tradingdate").alias("tradingdate"))
    # One row per first-quote date: bounded by the calendar.
    per_day = firsts.groupBy("tradingdate").agg(F.count(F.lit(1)).alias("_new"))
    w = Window.orderBy("tradingdate")
    cumulative = per_day.select(
        "tradingdate",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("universe"),
        F.date_sub(F.lead("tradingdate").over(w), 1).alias("valid_until"))
    return spread_over_dates(cumulative, dates, start, end).select(SNAP, "universe")


def stock_rating_history(inputs: Inputs, start: dt.date, end: dt.date,
                         state: DataFrame | None = None) -> DataFrame:
    """The stock rating for every bar date in ``[start, end]``; growth and
    value scores do not depend on the date, momentum and ranks do.  ``state``
    as in ``stock_overview_history``."""
    state = stock_states(inputs, start, end) if state is None else state
    return rating_history(inputs, state, state.select(SNAP).distinct(), start, end,
                          fundamentals.growth_score(inputs.income_statements, inputs.balance_sheets),
                          valuation.value_score(inputs.daily_ratios))


def rating_history(inputs: Inputs, state: DataFrame, dates: DataFrame, start: dt.date, end: dt.date,
                   growth: DataFrame, value: DataFrame) -> DataFrame:
    """The stock rating as of each of ``dates``, from each ticker's state on it, and from
    growth and value scores per ticker, or per ticker and snapshot date."""
    state = state.select("ticker", SNAP, "cash_flow_momentum", "rsi")
    keys = ["ticker", SNAP]
    cfm = ascending_ranks(state, ["ticker"], ["cash_flow_momentum"], groups=[SNAP],
                          suffix="_pos", size_col="universe")
    feeds = {ex: inputs.table(t) for ex, t in cf.FEED_TABLES.items()}
    quotes = checkpointed(cf.exchange_quotes(feeds, end).drop("open"))
    flows = money_flow_history(quotes, start, end, dates)
    rsi_points = F.when(F.col("rsi") > RSI_CAP, F.lit(0.0)).otherwise(
        F.lit(RSI_WEIGHT) * F.col("rsi"))
    flow_point = F.when(F.col("money_flow") > FLOW_THRESHOLD, F.lit(1.0)).otherwise(F.lit(0.0))
    momentum = cfm.join(flows, keys).select(
        *keys, F.when(F.col("rsi").isNotNull(),
                      F.lit(RANK_WEIGHT) * scaled("cash_flow_momentum_pos", "universe", 10)
                      + rsi_points + flow_point).alias("momentum"))
    on = [k for k in keys if k in growth.columns]
    rows = (momentum.join(growth.where(F.col("growth").isNotNull())
                          .select(*on, "growth", "growth_grade"), on)
            .join(value.select(*on, "value", "value_grade"), on))
    ranked = ascending_ranks(rows, ["ticker"], ["growth"], groups=[SNAP], suffix="_pos")
    # One row per snapshot date: bounded by the length of the range.
    quoted = F.broadcast(quoted_universe_history(quotes, start, end, dates))
    scored = ranked.drop("group_size").join(quoted, SNAP)
    dsc = (scaled("growth_pos", "universe", 10) + F.col("momentum")) / 2.0
    rating = scored.select("*", dsc.alias("dsc_rating")).select(
        F.xxhash64(F.col("ticker"), F.col(SNAP)).alias("id"), "ticker",
        F.col(SNAP).alias("tradingdate"), "growth", "value", "momentum",
        "dsc_rating", "growth_grade", "value_grade",
        momentum_grade("momentum").alias("momentum_grade"),
        rating_grade("dsc_rating").alias("rating_grade"),
        F.current_date().alias("date_create"))
    return stock_rating(rating)
