"""Daily snapshots published to named catalog tables for a range of dates, and what
readers of these tables see as of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.plans.backfill import (
    industry_overview_history,
    snapshot_dates,
    stock_overview_history,
    stock_rating_history,
    stock_states,
)
from equitylens.sources.sinks import replace_dates
from equitylens.sources.tables import Inputs

#: Published snapshot table -> its control figure.
SCORES = {"stock_overview": "buy_point", "stock_rating": "dsc_rating", "industry_overview": "buy_point"}


def publish_date_range(inputs: Inputs, start: dt.date, end: dt.date, database: str) -> DataFrame:
    """Publish the stock overview, stock rating and industry overview of every trading
    day from ``start`` to ``end`` to tables of these names in ``database``.

    A day's slice is replaced as a whole, and cleared when it has no rows; all other
    days keep theirs.  Returns, read back by name, each table's rows and mean score
    for each day.
    """
    spark = inputs.spark
    days = snapshot_dates(inputs.stock_prices, start, end)
    # As many as there are trading days in the range.
    dates = sorted(x[0] for x in days.collect())
    if not dates:
        return spark.createDataFrame([], "table_name string, tradingdate date, row_count long, mean_score double")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    state = stock_states(inputs, start, end)
    replace_dates(stock_overview_history(inputs, start, end, state), f"{database}.stock_overview", dates)
    replace_dates(stock_rating_history(inputs, start, end, state), f"{database}.stock_rating", dates)
    replace_dates(industry_overview_history(inputs, start, end), f"{database}.industry_overview", dates)
    return published_days(spark, database, dates)


def published_days(spark: SparkSession, database: str, dates: list[dt.date]) -> DataFrame:
    """Rows and mean score of each published table on each of ``dates``, 0 for none."""
    asked = spark.createDataFrame([(name, day) for name in SCORES for day in dates],
                                  "table_name string, tradingdate date")
    found = None
    for name, score in SCORES.items():
        rows = spark.table(f"{database}.{name}").where(F.col("tradingdate").between(
            F.lit(min(dates)), F.lit(max(dates))))
        part = rows.groupBy(F.lit(name).alias("table_name"), F.col("tradingdate").cast("date").alias("tradingdate")).agg(
            F.count(F.lit(1)).alias("row_count"), F.avg(score).alias("mean_score"))
        found = part if found is None else found.unionByName(part)
    return asked.join(found, ["table_name", "tradingdate"], "left").select(
        "table_name", "tradingdate", F.coalesce("row_count", F.lit(0)).alias("row_count"), "mean_score")


def _newest(rows: DataFrame, key: str, as_of: dt.date, names: dict[str, str]) -> DataFrame:
    """Each key's newest row at or before ``as_of``, whole, under new names."""
    picked = F.max(F.struct("tradingdate", *[c for c in names if c != "tradingdate"])).alias("row")
    newest = rows.where(F.col("tradingdate") <= F.lit(as_of)).groupBy(key).agg(picked)
    return newest.select(key, *[F.col(f"row.{c}").alias(n) for c, n in names.items()])


def published_rows_as_of(spark: SparkSession, database: str, ticker_industry: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Each ticker's newest published overview and rating and its level-2 industry's
    newest overview as of a date, read by name from ``database``.

    The three rows are found on their own, so their dates may differ; later
    snapshots change nothing, and their partitions aren't read.
    """
    overview = _newest(spark.table(f"{database}.stock_overview"), "ticker", as_of, {
        "tradingdate": "overview_date", **{c: c for c in (
            "closeprice", "stock_valuation", "liquidity", "buy_point", "cash_flow_momentum_rank")}})
    rating = _newest(spark.table(f"{database}.stock_rating"), "ticker", as_of, {
        "tradingdate": "rating_date", "dsc_rating": "dsc_rating", "dsc_rating_ranking": "dsc_rating_ranking"})
    industry = _newest(spark.table(f"{database}.industry_overview"), "icbcode", as_of, {
        "tradingdate": "industry_date", "buy_point": "industry_buy_point"}).withColumnRenamed("icbcode", "l2_code")
    return (overview.join(rating.withColumn("rating_date", F.col("rating_date").cast("date")), "ticker", "left")
            .join(ticker_industry.select("ticker", "l2_code"), "ticker", "left")
            .join(industry, "l2_code", "left")
            .select(*overview.columns, *rating.columns[1:], "l2_code", *industry.columns[1:]))
