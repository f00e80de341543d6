"""Price distributions of any period from stored monthly summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker

QUANTILES = (0.05, 0.25, 0.50, 0.75, 0.95)
#: Accuracy parameter of the sketches: ranks are off by about 2.3 / ACCURACY, merged or not.
ACCURACY = 1000


def monthly_price_summaries(prices: DataFrame) -> DataFrame:
    """One summary for each ticker and month: number, least and greatest of its prices
    above 0, and a quantile sketch.  Each delivery counts once, also superseded ones.

    A sketch of up to ``ACCURACY`` prices holds them all, and of more a few thousand.
    """
    delivered = prices.where(F.col("closeprice") > 0).select(
        "ticker", "tradingdate", "updated_at", "closeprice").distinct()
    return delivered.groupBy(
        normalize_ticker("ticker").alias("ticker"), F.trunc("tradingdate", "month").alias("month")).agg(
        F.count("*").alias("prices"), F.min("closeprice").alias("min_price"), F.max("closeprice").alias("max_price"),
        F.kll_sketch_agg_double("closeprice", F.lit(ACCURACY)).alias("sketch"))


def price_distribution(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Number, range and quantiles of each ticker's prices from the month of ``first``
    to that of ``last``, from the summaries alone."""
    months = summaries.where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
    merged = months.groupBy("ticker").agg(
        F.sum("prices").alias("prices"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES)))
    return merged.withColumn("found", found).select(
        "ticker", "prices", "min_price",
        *[F.col("found")[k].alias(f"p{round(100 * q):02d}") for k, q in enumerate(QUANTILES)], "max_price")
