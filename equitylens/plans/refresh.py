"""The daily refresh: all seven results for one business date from one set of
inputs, in data-dependency order, in one Spark session.

The de-duplicated bars feed four results, so they are written once under the
output folder and read back: the write cuts the lineage (a lost executor
recomputes from the written table, not from the raw feed) and every later
stage scans the compact bars instead of the raw deliveries.  Smoothed closes
and RSI come from one window pass over the history, and the business-date
snapshot feeds both the overview and the rating, which also reads the overview
written just before; frames with several readers go to the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.operators import fundamentals, valuation
from equitylens.operators.indicators import stock_snapshot
from equitylens.plans import industry, rating, stock
from equitylens.settings import checkpointed, scratch_path
from equitylens.sources import conform as cf
from equitylens.sources.sinks import overwrite_table, read_snapshot, replace_snapshot
from equitylens.sources.tables import Inputs

WHOLE_TABLES = ("stock_ema", "stock_rsi", "industry_ema", "stock_growth")
SNAPSHOTS = ("stock_overview", "stock_rating", "industry_overview")


def write_bars(bars: DataFrame, out: str, bucketed_table: str | None = None,
               buckets: int = 256) -> DataFrame:
    """Write the de-duplicated bars and return a frame reading them back.

    With ``bucketed_table`` (a catalog table name) the bars are saved bucketed
    and sorted by ticker: later per-ticker windows read each bucket as one
    partition and need no shuffle.  Otherwise they are a Parquet folder under
    ``out``.
    """
    spark = bars.sparkSession
    if bucketed_table:
        (bars.write.mode("overwrite").bucketBy(buckets, "ticker")
         .sortBy("ticker", "tradingdate").option("path", f"{out}/bars")
         .saveAsTable(bucketed_table))
        return spark.table(bucketed_table)
    return spark.read.schema(bars.schema).parquet(overwrite_table(bars, f"{out}/bars"))


def daily_refresh(inputs: Inputs, as_of: dt.date, out: str | None = None,
                  now: dt.datetime | None = None, bucketed_table: str | None = None,
                  buckets: int = 256) -> DataFrame:
    """Write the seven results under ``out`` and return ``manifest`` of them.
    ``bucketed_table`` names a catalog table for the bars (see ``write_bars``)."""
    spark = inputs.spark
    out = (out or scratch_path(spark, "refresh")).rstrip("/")
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    today = now.date() if now is not None else None

    bars = write_bars(cf.bars_as_stored(inputs.stock_prices), out, bucketed_table, buckets)

    # Stage 1: whole-history results (no business date).  Smoothed closes and
    # RSI share one exchange and one sort of the bar history.
    indicators = checkpointed(stock.stock_indicators(bars))
    overwrite_table(indicators.select("ticker", "tradingdate", "closeprice", *stock.EMA_COLUMNS),
                    f"{out}/stock_ema")
    overwrite_table(indicators.select("ticker", "tradingdate", "closeprice", "rsi"),
                    f"{out}/stock_rsi")
    overwrite_table(industry.industry_ema(inputs.industry_indexes, inputs.icb_industries),
                    f"{out}/industry_ema")
    growth = fundamentals.stock_growth(inputs.income_statements, inputs.balance_sheets,
                                       inputs.organizations, inputs.icb_industries)
    zero = F.lit(0.0)
    overwrite_table(growth.select("*", zero.alias("icb_netsale"), zero.alias("icb_net_profit"),
                                  zero.alias("icb_equity"), stamp.alias("createdate"),
                                  stamp.alias("updatedate")),
                    f"{out}/stock_growth")

    # Stage 2: business-date snapshots.
    snapshot = checkpointed(stock_snapshot(bars, as_of))
    overview = stock.stock_overview(
        bars, inputs.daily_ratios, inputs.organizations,
        fundamentals.balance_growth(inputs.balance_sheets), as_of, snapshot=snapshot)
    replace_snapshot(overview, f"{out}/stock_overview", as_of)
    written = read_snapshot(spark, f"{out}/stock_overview", overview.schema).where(
        F.col("tradingdate") == F.lit(as_of))

    feeds = {ex: inputs.table(t) for ex, t in cf.FEED_TABLES.items()}
    composite = rating.rating_from_overview(
        written, snapshot, rating.chaikin_money_flow(feeds, as_of),
        fundamentals.growth_score(inputs.income_statements, inputs.balance_sheets),
        valuation.value_score(inputs.daily_ratios),
        rating.quoted_universe(feeds, as_of), as_of, today)
    replace_snapshot(rating.stock_rating(composite), f"{out}/stock_rating", as_of)

    replace_snapshot(industry.industry_overview(inputs.industry_indexes, inputs.industry_ratios,
                                                inputs.icb_industries, as_of, now),
                     f"{out}/industry_overview", as_of)
    return manifest(spark, out, as_of)


def manifest(spark: SparkSession, out: str, as_of: dt.date) -> DataFrame:
    """Where each of the seven results lies, its rows and their first and last date,
    read back from what was written; of the snapshots only ``as_of``'s slice."""
    parts = []
    for name in (*WHOLE_TABLES, *SNAPSHOTS):
        rows = spark.read.parquet(f"{out}/{name}")
        day = F.col("tradingdate").cast("date") if "tradingdate" in rows.columns else F.lit(None).cast("date")
        if name in SNAPSHOTS:
            rows = rows.where(day == F.lit(as_of))
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"),
                              F.max(day).alias("last_date")).select(
            F.lit(name).alias("result"), F.lit(f"{out}/{name}").alias("location"),
            "row_count", "first_date", "last_date"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
