"""Risk of single stocks: volatility, deepest fall and beta against an index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import safe_div
from equitylens.operators.series import newest_rows, up_to


def stock_risk_profile(bars: DataFrame, ticker_industry: DataFrame, index: DataFrame,
                       as_of: dt.date, rows: int = 240) -> DataFrame:
    """Risk of each ticker over its newest ``rows`` clean bars through ``as_of``.

    ``volatility`` is the sample deviation of bar-to-bar returns, ``max_drawdown``
    the least of close over highest close so far, less 1.  ``beta`` compares returns
    with those of ``index`` (icbcode, tradingdate, closeindex), the series of the
    ticker's level-2 industry, between the same two dates; a return without a usable
    index value on both dates is no pair.
    """
    recent = newest_rows(up_to(bars, as_of), ["ticker"], ["tradingdate"], rows).select(
        "ticker", "tradingdate", "close")
    levels = index.where((F.col("closeindex") != 0) & F.col("closeindex").isNotNull()).select(
        F.col("icbcode").alias("l2_code"), "tradingdate", "closeindex")
    placed = (recent.join(ticker_industry.select("ticker", "l2_code"), "ticker", "left")
              .join(levels, ["l2_code", "tradingdate"], "left"))
    w = Window.partitionBy("ticker").orderBy("tradingdate")
    highest = F.max("close").over(w.rowsBetween(Window.unboundedPreceding, 0))
    steps = placed.select(
        "ticker", "l2_code",
        (safe_div("close", F.lag("close").over(w)) - 1.0).alias("r"),
        (safe_div("closeindex", F.lag("closeindex").over(w)) - 1.0).alias("m"),
        (safe_div("close", highest) - 1.0).alias("fall"))
    paired = F.col("r").isNotNull() & F.col("m").isNotNull()
    r, m = F.when(paired, F.col("r")), F.when(paired, F.col("m"))
    return steps.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.stddev_samp("r").alias("volatility"),
        F.min("fall").alias("max_drawdown"), F.first("l2_code").alias("l2_code"),
        F.count(m).alias("pairs"),
        # An index that never moves has no variance but for rounding.
        F.when(F.min(m) < F.max(m), F.try_divide(F.covar_samp(r, m), F.var_samp(m))).alias("beta"))
