"""Technical indicators over keyed daily series.

Two shapes are used:

* **Per-bar history** (``smooth_expanding``, ``smooth_rolling``, ``rsi``,
  ``rolling_price_stats``): window functions over one ``partitionBy(key)
  .orderBy(date)`` spec, so all columns share a single exchange and a single
  Window operator.
* **Snapshot on a business date** (``stock_snapshot``, ``industry_snapshot``,
  ``money_flow``): number each key's rows newest first once, then compute every
  trailing statistic as a conditional aggregate in one ``groupBy``.  The
  aggregate reuses the window's partitioning, so a whole snapshot costs one
  scan, one exchange and one sort.

Naming follows the published results: the smoothed "ema" columns blend the
close with a mean of earlier closes; they are not recursive averages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import safe_div
from equitylens.operators.series import up_to
from equitylens.settings import EMA_PERIODS, MAX_LOOKBACK


def alpha(n: int) -> float:
    """Smoothing weight of period ``n``."""
    return 2 / (n + 1)


def blend(value: Column, base: Column, n: int) -> Column:
    """``a * value + (1 - a) * base`` with ``a = 2 / (n + 1)``."""
    a = alpha(n)
    return F.lit(a) * value + F.lit(1 - a) * base


def smooth_expanding(df: DataFrame, key: Sequence[str] = ("ticker",), value: str = "close",
                     periods: Sequence[int] = EMA_PERIODS, date_col: str = "tradingdate",
                     prefix: str = "ema_") -> DataFrame:
    """Adds ``ema_N = a * value + (1 - a) * m`` where ``m`` is the mean of all
    earlier non-null values of the key.  ``m`` does not depend on N, so one
    window aggregate serves every period.  NULL on the first row."""
    w = (Window.partitionBy(*key).orderBy(date_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    base = F.avg(value).over(w)
    return df.select("*", *[blend(F.col(value), base, n).alias(f"{prefix}{n}") for n in periods])


def smooth_rolling(df: DataFrame, key: Sequence[str], value: str,
                   periods: Sequence[int] = EMA_PERIODS, date_col: str = "tradingdate",
                   prefix: str = "ema_") -> DataFrame:
    """Adds ``ema_N = a * value + (1 - a) * m_N`` where ``m_N`` is the mean of
    the non-null values of the N rows just before the current one (fewer near
    the start).  All periods share one Window operator."""
    w = Window.partitionBy(*key).orderBy(date_col)
    return df.select("*", *[
        blend(F.col(value), F.avg(value).over(w.rowsBetween(-n, -1)), n).alias(f"{prefix}{n}")
        for n in periods
    ])


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Non-negative gain and loss of a change; both 0 when the change is NULL."""
    gain = F.when(change > 0, change).otherwise(F.lit(0.0))
    loss = F.when(change < 0, -change).otherwise(F.lit(0.0))
    return gain, loss


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """``100 - 100 / (1 + gain / loss)``; NULL when the mean loss is 0."""
    return F.lit(100.0) - safe_div(F.lit(100.0), F.lit(1.0) + safe_div(avg_gain, avg_loss))


def rsi(df: DataFrame, key: Sequence[str] = ("ticker",), value: str = "close", n: int = 14,
        date_col: str = "tradingdate", out: str = "rsi") -> DataFrame:
    """Relative strength with simple means over the current row and up to
    ``n - 1`` preceding rows.  Two stacked windows on one partitioning."""
    w = Window.partitionBy(*key).orderBy(date_col)
    gain, loss = gain_loss(F.col(value) - F.lag(value).over(w))
    staged = df.select("*", gain.alias("_gain"), loss.alias("_loss"))
    frame = w.rowsBetween(-(n - 1), 0)
    return staged.select(
        *df.columns,
        rsi_from_means(F.avg("_gain").over(frame), F.avg("_loss").over(frame)).alias(out),
    )


def _at(rn: Column, k: int, col: str) -> Column:
    return F.max(F.when(rn == k, F.col(col)))


def stock_snapshot(bars: DataFrame, as_of: dt.date, periods: Sequence[int] = EMA_PERIODS,
                   rsi_n: int = 14) -> DataFrame:
    """Per-ticker state on ``as_of`` in one pass over the bars through it.

    One row per ticker with a bar dated at or before ``as_of``:

    * the newest bar's date, open, close and volume; closes at rn 6, 21, 120, 240
    * trailing means over 10/20/50 bars, the 10-bar sample deviation, 20-bar
      total volume and the number of bars among the newest 400
    * ``ema_N`` of the bar dated exactly ``as_of`` (NULL without one), from the
      close on that date and the mean of all earlier closes
    * the RSI of the newest bar, from gains and losses over its ``rsi_n`` rows
    """
    w = Window.partitionBy("ticker").orderBy(F.col("tradingdate").desc())
    ranked = up_to(bars, as_of).select(
        "ticker", "tradingdate", "open", "close", "volume",
        F.row_number().over(w).alias("rn"),
        (F.col("close") - F.lead("close").over(w)).alias("change"),
    )
    rn = F.col("rn")
    gain, loss = gain_loss(F.col("change"))
    before = F.col("tradingdate") < F.lit(as_of)
    on_day = F.col("tradingdate") == F.lit(as_of)
    agg = ranked.groupBy("ticker").agg(
        _at(rn, 1, "tradingdate").alias("last_date"),
        _at(rn, 1, "open").alias("openprice"),
        _at(rn, 1, "close").alias("closeprice"),
        _at(rn, 1, "volume").alias("volume"),
        _at(rn, 6, "close").alias("perfomance_6"),
        _at(rn, 21, "close").alias("perfomance_21"),
        _at(rn, 120, "close").alias("perfomance_120"),
        _at(rn, 240, "close").alias("perfomance_240"),
        F.avg(F.when(rn <= 10, F.col("close"))).alias("average_price_10d"),
        F.stddev_samp(F.when(rn <= 10, F.col("close"))).alias("stddev_close_10d"),
        F.avg(F.when(rn <= 20, F.col("close"))).alias("average_price_20d"),
        F.avg(F.when(rn <= 50, F.col("close"))).alias("average_price_50d"),
        F.avg(F.when(rn <= 20, F.col("volume"))).alias("average_volume_20d"),
        F.avg(F.when(rn <= 50, F.col("volume"))).alias("average_volume_50d"),
        F.sum(F.when(rn <= 20, F.col("volume"))).alias("total_volume_20d"),
        F.count(F.when(rn <= MAX_LOOKBACK, F.lit(1))).alias("barindex"),
        F.max(F.when(on_day, F.col("close"))).alias("close_on_date"),
        F.avg(F.when(before, F.col("close"))).alias("earlier_mean"),
        F.avg(F.when(rn <= rsi_n, gain)).alias("avg_gain"),
        F.avg(F.when(rn <= rsi_n, loss)).alias("avg_loss"),
    )
    perf = F.when(F.col("closeprice").isNotNull() & F.col("perfomance_6").isNotNull(),
                  F.lit(100.0) * (safe_div("closeprice", "perfomance_6") - 1.0)
                  ).otherwise(F.lit(0.0))
    return agg.select(
        "*",
        perf.alias("stock_perfomance_5d"),
        *[blend(F.col("close_on_date"), F.col("earlier_mean"), n).alias(f"ema_{n}")
          for n in periods],
        rsi_from_means(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"),
    )


def trend(e5: Column, e15: Column, e20: Column, e50: Column, e200: Column) -> Column:
    """``(e5 + e15 - e20 - e50) / e200``."""
    return safe_div(e5 + e15 - e20 - e50, e200)


def flow(e5: Column, e15: Column, e20: Column, e50: Column, e200: Column) -> Column:
    """``(e15 - e50) / e200 + (e5 - e20) / e200``; kept apart from ``trend``
    although equal in exact arithmetic."""
    return safe_div(e15 - e50, e200) + safe_div(e5 - e20, e200)


def stock_signal_columns(min_bars: int = 200, min_volume: int = 10000) -> list[Column]:
    """Trend, accumulation and cash-flow signals with the stock fallbacks:
    0 for a missing trend base or deviation, 0 for a short history and -999
    for thin trading.  A chosen formula may still be NULL."""
    e5, e15, e20, e50, e200 = (F.col(f"ema_{n}") for n in (5, 15, 20, 50, 200))
    sd = F.col("stddev_close_10d")
    cash = flow(e5, e15, e20, e50, e200)
    return [
        F.when(sd.isNotNull() & (sd != 0), safe_div(e20, sd)).otherwise(F.lit(0.0))
        .alias("accumulate_point"),
        F.when(e200.isNotNull() & (e200 != 0), trend(e5, e15, e20, e50, e200))
        .otherwise(F.lit(0.0)).alias("uptrend"),
        F.when(F.col("barindex") > min_bars, cash).otherwise(F.lit(0.0)).alias("cash_flow"),
        F.when(F.col("total_volume_20d") > min_volume, cash).otherwise(F.lit(-999.0))
        .alias("cash_flow_momentum"),
    ]


def industry_snapshot(series: DataFrame, as_of: dt.date,
                      periods: Sequence[int] = EMA_PERIODS) -> DataFrame:
    """Per-industry state on ``as_of``, for codes with a row exactly on it.

    ``ema_N`` blends the close on ``as_of`` with the mean of the N rows just
    before it; trailing mean and sample deviation over the newest 10 rows, and
    the number of rows among the newest 400.
    """
    w = Window.partitionBy("icbcode").orderBy(F.col("tradingdate").desc())
    ranked = up_to(series, as_of).select(
        "icbcode", "tradingdate", "closeindex", F.row_number().over(w).alias("rn"))
    rn, close = F.col("rn"), F.col("closeindex")
    agg = ranked.groupBy("icbcode").agg(
        F.max(F.when(rn == 1, F.col("tradingdate"))).alias("last_date"),
        F.max(F.when(rn == 1, close)).alias("closeindex"),
        F.avg(F.when(rn <= 10, close)).alias("average_index_10d"),
        F.stddev_samp(F.when(rn <= 10, close)).alias("stddev_close_index"),
        F.count(F.when(rn <= MAX_LOOKBACK, F.lit(1))).alias("barindex"),
        *[F.avg(F.when((rn >= 2) & (rn <= n + 1), close)).alias(f"_prev_{n}") for n in periods],
    ).where(F.col("last_date") == F.lit(as_of))
    return agg.select(
        "icbcode", "closeindex", "average_index_10d", "stddev_close_index", "barindex",
        *[blend(F.col("closeindex"), F.col(f"_prev_{n}"), n).alias(f"ema_{n}") for n in periods],
    )


def industry_signal_columns(min_bars: int = 200, short_history: float = -2.0) -> list[Column]:
    """Industry signals: NULL for a missing trend base or deviation, and -2
    for a short history."""
    e5, e15, e20, e50, e200 = (F.col(f"ema_{n}") for n in (5, 15, 20, 50, 200))
    sd = F.col("stddev_close_index")
    return [
        F.when(e200.isNotNull() & (e200 != 0), trend(e5, e15, e20, e50, e200)).alias("uptrend"),
        F.when(sd.isNotNull() & (sd != 0), safe_div(e20, sd)).alias("accumulate_point"),
        F.when(F.col("barindex") > min_bars, flow(e5, e15, e20, e50, e200))
        .otherwise(F.lit(short_history)).alias("cash_flow"),
    ]


def rolling_price_stats(bars: DataFrame) -> DataFrame:
    """Trailing statistics as of every bar, from one ascending window.

    Each row equals the business-date snapshot taken on that bar's date, so
    snapshots for many past dates come from one pass.  Every figure aggregates
    its own rows, so a wild value is forgotten once it leaves the frame.
    """
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    close = F.col("close")
    earlier = F.lag("close", 5).over(w)
    return bars.select(
        "ticker", "tradingdate",
        F.avg(close).over(w.rowsBetween(-9, 0)).alias("average_price_10d"),
        F.avg("close").over(w.rowsBetween(-19, 0)).alias("average_price_20d"),
        F.avg("close").over(w.rowsBetween(-49, 0)).alias("average_price_50d"),
        F.stddev_samp(close).over(w.rowsBetween(-9, 0)).alias("stddev_close_10d"),
        F.sum("volume").over(w.rowsBetween(-19, 0)).alias("total_volume_20d"),
        F.avg("volume").over(w.rowsBetween(-19, 0)).alias("average_volume_20d"),
        F.least(F.row_number().over(w), F.lit(MAX_LOOKBACK)).cast("long").alias("barindex"),
        F.when(close.isNotNull() & earlier.isNotNull(),
               F.lit(100.0) * (safe_div(close, earlier) - 1.0)).otherwise(F.lit(0.0))
        .alias("stock_perfomance_5d"),
    )


def money_flow(quotes: DataFrame, window_rows: int = 50) -> DataFrame:
    """Chaikin money flow per ticker over its newest ``window_rows`` quotes.

    ``quotes`` is the consolidated quote set already cut at the business date;
    rows of all feeds count together.  A row adds
    ``((close - low) - (high - close)) / (high - low) * volume`` when
    ``high > low`` and ``volume > 0``, else 0; the flow is that sum over the
    total volume, or 0 without positive volume.  ``bars`` counts the ticker's
    rows among its newest 400.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("tradingdate").desc(), F.col("exchange"))
    ranked = (quotes.select("ticker", "high", "low", "close", "volume",
                            F.row_number().over(w).alias("rn"))
              .where(F.col("rn") <= MAX_LOOKBACK))
    hi, lo, cl, vol, rn = (F.col(c) for c in ("high", "low", "close", "volume", "rn"))
    contribution = F.when(
        (rn <= window_rows) & (hi > lo) & (vol > 0),
        F.coalesce(safe_div((cl - lo) - (hi - cl), hi - lo) * vol, F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    agg = ranked.groupBy("ticker").agg(
        F.sum(F.when(rn <= window_rows, vol)).alias("total_volume"),
        F.sum(contribution).alias("flow_sum"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select(
        "ticker", "total_volume",
        F.when(F.col("total_volume") > 0, safe_div("flow_sum", "total_volume"))
        .otherwise(F.lit(0.0)).alias("money_flow"),
        "bars",
    )
