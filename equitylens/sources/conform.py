"""Conforming raw feeds into clean, readable, one-row-per-key frames.

Every de-duplication here is a hash aggregate, so Spark combines rows
map-side before the shuffle: a ticker delivered as thousands of intraday
snapshots per day is reduced on each executor first and never lands whole on
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitylens.functions.columns import normalize_ticker, path_part
from equitylens.settings import ALL_MARKETS

BAR_VALUES = ("open", "high", "low", "close", "volume")

# Exchange feeds and the columns that carry their prices.  HOSE and HNX
# deliver prices adjusted for splits and dividends; UPCOM only plain prices.
EXCHANGE_PRICE_COLUMNS = {
    "HOSE": ("openpriceadjusted", "highestpriceadjusted", "lowestpriceadjusted",
             "closepriceadjusted"),
    "HNX": ("openpriceadjusted", "highestpriceadjusted", "lowestpriceadjusted",
            "closepriceadjusted"),
    "UPCOM": ("openprice", "highestprice", "lowestprice", "closeprice"),
}
FEED_TABLES = {"HOSE": "hose_quotes", "HNX": "hnx_quotes", "UPCOM": "upcom_quotes"}


def latest_deliveries(prices: DataFrame, ticker: Column | None = None) -> DataFrame:
    """One bar per (ticker, tradingdate): the delivery with the latest updated_at.

    Each value is taken from that delivery with ``max_by``, NULLs included, so a
    newer delivery's NULL is never filled from an older one.  Deliveries equal
    in ticker, date and time are copies, so which copy wins does not matter.
    ``ticker`` overrides the key expression (default: the ticker as stored).
    """
    key = (ticker if ticker is not None else F.col("ticker")).alias("ticker")
    src = prices.select(
        key, "tradingdate", "updated_at",
        F.col("openprice").alias("open"), F.col("highestprice").alias("high"),
        F.col("lowestprice").alias("low"), F.col("closeprice").alias("close"),
        "volume",
    )
    return src.groupBy("ticker", "tradingdate").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in BAR_VALUES],
        F.max("updated_at").alias("updated_at"),
    )


def rejection_reason() -> Column:
    """Why a bar is unusable, or NULL when it is fine."""
    close, vol, hi, lo = F.col("close"), F.col("volume"), F.col("high"), F.col("low")
    return (
        F.when(close.isNull(), F.lit("null_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
        .when(vol < 0, F.lit("negative_volume"))
        .when(hi < lo, F.lit("high_below_low"))
    )


def reviewed_deliveries(prices: DataFrame) -> DataFrame:
    """Latest delivery per normalised (ticker, tradingdate) with a ``reason``
    column that is NULL for usable bars."""
    latest = latest_deliveries(prices, ticker=normalize_ticker("ticker"))
    return latest.withColumn("reason", rejection_reason())


BAR_COLUMNS = ("ticker", "tradingdate", *BAR_VALUES, "updated_at")


def accepted_bars(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(F.col("reason").isNull()).select(*BAR_COLUMNS)


def quarantined_bars(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(F.col("reason").isNotNull()).select(*BAR_COLUMNS, "reason")


def conform_price_bars(prices: DataFrame) -> DataFrame:
    """Clean daily bars: normalised tickers, latest delivery per day, and no
    bar where that delivery is unusable (older deliveries never stand in)."""
    return accepted_bars(reviewed_deliveries(prices))


def bars_as_stored(prices: DataFrame) -> DataFrame:
    """Bars used by the indicators: latest delivery per (ticker, tradingdate),
    tickers compared exactly as stored, no rows set aside."""
    return latest_deliveries(prices)


def conform_daily_ratios(ratios: DataFrame) -> DataFrame:
    """Readable daily ratios, one row per (ticker, tradingdate)."""
    return ratios.dropDuplicates(["ticker", "tradingdate"]).select(
        "ticker", "tradingdate",
        F.col("rtd3").alias("shares"), F.col("rtd5").alias("free_float"),
        F.col("rtd7").alias("book_value"), F.col("rtd11").alias("market_cap"),
        F.col("rtd14").alias("eps"), F.col("rtd21").alias("pe"),
        F.col("rtd25").alias("pb"), F.col("rtd30").alias("ev_ebitda"),
    )


STATEMENT_KEY = ("ticker", "yearreport", "lengthreport")


def active_quarters(statements: DataFrame) -> DataFrame:
    """Active (status 1) quarterly rows, one per (ticker, year, period)."""
    return (statements.where((F.col("status") == 1) & F.col("lengthreport").between(1, 4))
            .dropDuplicates(list(STATEMENT_KEY)))


def one_version_per_quarter(statements: DataFrame) -> DataFrame:
    """Quarterly rows (periods 1-4) of any status, one per (ticker, year, period).

    Where a quarter has an active and a superseded version, the active one is
    kept; copies of a version are identical.  One aggregate, combined
    map-side.
    """
    quarters = statements.where(F.col("lengthreport").between(1, 4))
    values = [c for c in quarters.columns if c not in (*STATEMENT_KEY, "status")]
    return quarters.groupBy(*STATEMENT_KEY).agg(
        *[F.max_by(c, "status").alias(c) for c in values],
        F.max("status").alias("status"),
    )


def align_statements(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Active quarterly income and balance rows inner-joined on ticker, year
    and period, with readable names."""
    inc = active_quarters(income)
    bal = active_quarters(balance).select(*STATEMENT_KEY, "bsa53", "bsa78", "bsa80")
    return inc.join(bal, list(STATEMENT_KEY), "inner").select(
        "ticker", F.col("yearreport").alias("year"), F.col("lengthreport").alias("quarter"),
        F.col("comtypecode").alias("company_type"),
        F.col("isa3").alias("net_sales"), F.col("isa5").alias("gross_profit"),
        F.col("isa16").alias("pretax_profit"), F.col("isa20").alias("net_profit"),
        F.col("isb27").alias("net_interest_income"), F.col("isb38").alias("operating_income"),
        F.col("isi64").alias("insurance_revenue"), F.col("isi100").alias("financial_profit"),
        F.col("bsa53").alias("total_assets"), F.col("bsa78").alias("equity"),
        F.col("bsa80").alias("paid_in_capital"),
    )


def conflicting_active_rows(statements: DataFrame, name: str) -> DataFrame:
    """Quarter keys of one statement table with several distinct active rows."""
    active = (statements.where((F.col("status") == 1) & F.col("lengthreport").between(1, 4))
              .distinct())
    return (active.groupBy(*STATEMENT_KEY).agg(F.count(F.lit(1)).alias("active_rows"))
            .where(F.col("active_rows") > 1)
            .select(F.lit(name).alias("statement"), *STATEMENT_KEY, "active_rows"))


def exchange_quotes(feeds: dict[str, DataFrame], as_of: dt.date | None = None,
                    active_only: bool = True) -> DataFrame:
    """The exchange feeds as one tagged daily quote set.

    Each feed keeps its own rows (a ticker quoted on two markets on one day
    yields two rows); exact repeats within a feed count once.  HOSE and HNX
    contribute adjusted prices, UPCOM plain prices.  The status and date
    filters sit on each feed so they reach its Parquet scan.
    """
    parts = []
    for exchange, df in feeds.items():
        o, h, lo, c = EXCHANGE_PRICE_COLUMNS[exchange]
        if active_only:
            df = df.where(F.col("status") == 1)
        if as_of is not None:
            df = df.where(F.col("tradingdate") <= F.lit(as_of))
        parts.append(
            df.select(
                "ticker", "tradingdate",
                F.col(o).alias("open"), F.col(h).alias("high"),
                F.col(lo).alias("low"), F.col(c).alias("close"),
                F.col("totalmatchvolume").alias("volume"),
            ).dropDuplicates(["ticker", "tradingdate"])
            # Named last: a text value would turn the hash aggregate into a sort.
            .select("ticker", "tradingdate", F.lit(exchange).alias("exchange"), *BAR_VALUES)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def industry_series(indexes: DataFrame, group: str = ALL_MARKETS) -> DataFrame:
    """One market group's industry index rows, one per (icbcode, tradingdate)."""
    return (indexes.where(F.col("comgroupcode") == group)
            .select("icbcode", "tradingdate", "closeindex")
            .dropDuplicates(["icbcode", "tradingdate"]))


def industry_levels(industries: DataFrame) -> DataFrame:
    """Industry tree rows with their level-2 ancestor's code and name.

    Paths are split at every '/', counting from 1, so a level-1 name that itself
    contains '/' yields a piece of that name; a missing part is ''.
    """
    return industries.select(
        "icbcode", "icbname", "icblevel",
        path_part("icbcodepath", 2).alias("l2_code"),
        path_part("icbnamepath", 2).alias("l2_name"),
    )


def ticker_industry_level2(organizations: DataFrame, industries: DataFrame) -> DataFrame:
    """Each company's industry and its level-2 ancestor (inner join on icbcode)."""
    return organizations.select("ticker", "comtypecode", "icbcode").join(
        industry_levels(industries), "icbcode", "inner",
    ).select("ticker", "comtypecode", "icbcode", "icblevel", "l2_code", "l2_name")
