"""Valuation: latest ratios, sector multiples, fair-value zones, value score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import band_points, letter_grade, safe_div
from equitylens.operators.series import latest_per_key, newest_rows, up_to
from equitylens.settings import FINANCIAL_TYPES, MAX_LOOKBACK

# Coded daily ratio columns and their published names.
STOCK_RATIO_NAMES = (
    ("rtd11", "marcap"), ("rtd3", "outstanding_shares"), ("rtd5", "free_float"),
    ("rtd14", "eps"), ("rtd21", "pe"), ("rtd25", "pb"), ("rtd30", "ev_ebitda"),
    ("rtd7", "book_value"),
)
INDUSTRY_RATIO_NAMES = (
    ("rsd11", "marcap"), ("rsd21", "pe"), ("rsd25", "pb"), ("rsd30", "ev_ebitda"),
    ("rsd36", "dividend_yield"),
)


def latest_stock_ratios(ratios: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's newest daily ratio row at or before ``as_of``, whole, plus
    ``peg = pe / eps`` (it divides by EPS, not by growth)."""
    latest = latest_per_key(up_to(ratios, as_of), ["ticker"], "tradingdate",
                            [c for c, _ in STOCK_RATIO_NAMES])
    return latest.select(
        "ticker", F.col("tradingdate").alias("ratio_date"),
        *[F.col(c).alias(n) for c, n in STOCK_RATIO_NAMES],
        safe_div("rtd21", "rtd14").alias("peg"),
    )


def latest_industry_ratios(industry_ratios: DataFrame, as_of: dt.date,
                           group: str = "HOHAUP") -> DataFrame:
    """Each industry's newest ratio row of one market group at or before ``as_of``."""
    rows = up_to(industry_ratios.where(F.col("comgroupcode") == group), as_of)
    latest = latest_per_key(rows, ["icbcode"], "tradingdate",
                            [c for c, _ in INDUSTRY_RATIO_NAMES])
    return latest.select(
        "icbcode", F.col("tradingdate").alias("ratio_date"),
        *[F.col(c).alias(n) for c, n in INDUSTRY_RATIO_NAMES],
    )


def is_financial(company_type) -> F.Column:
    return company_type.isin(*FINANCIAL_TYPES)


def sector_multiple(ratios: DataFrame, organizations: DataFrame, as_of: dt.date,
                    rows: int = 240) -> DataFrame:
    """Mean multiple over each ticker's newest ``rows`` ratio rows: P/B for
    securities firms, insurers and banks, P/E for every other company
    (including one with no company row); the unused mean is NULL."""
    recent = newest_rows(up_to(ratios, as_of).dropDuplicates(["ticker", "tradingdate"]),
                         ["ticker"], ["tradingdate"], rows)
    means = recent.groupBy("ticker").agg(F.avg("rtd21").alias("_pe"), F.avg("rtd25").alias("_pb"))
    typed = means.join(organizations.select("ticker", "comtypecode"), "ticker", "left")
    fin = is_financial(F.col("comtypecode"))
    return typed.select(
        "ticker", "comtypecode",
        F.when(fin, F.lit(None).cast("double")).otherwise(F.col("_pe")).alias("average_pe_12m"),
        F.when(fin, F.col("_pb")).alias("average_pb_12m"),
    )


def fair_value_zones(last_close: DataFrame, multiples: DataFrame,
                     latest_ratios: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Fair value per share and price zones.

    ``last_close`` has (keys, close); ``multiples`` is ``sector_multiple``;
    ``latest_ratios`` supplies ``book_value``; all three are joined on ``keys``.
    Value is the sector multiple times book value over 1000; zones are 0.8, 1
    and 1.2 times the value, and the sell zone is ``1.2 * close / 1000`` when
    that exceeds 1.5 times the value.
    """
    on = list(keys)
    joined = (last_close.join(multiples.select(*on, "comtypecode", "average_pe_12m",
                                               "average_pb_12m"), on, "left")
              .join(latest_ratios.select(*on, "book_value"), on, "left"))
    return with_zones(joined)


def with_zones(df: DataFrame) -> DataFrame:
    """Adds stock_valuation and the four price zones to rows carrying close,
    comtypecode, average_pe_12m, average_pb_12m and book_value."""
    fin = is_financial(F.col("comtypecode"))
    v = F.when(fin, F.col("average_pb_12m") * F.col("book_value") / 1000.0).otherwise(
        F.col("average_pe_12m") * F.col("book_value") / 1000.0)
    staged = df.select("*", v.alias("stock_valuation"))
    val = F.col("stock_valuation")
    high_close = F.lit(1.2) * F.col("close") / 1000.0
    return staged.select(
        "*",
        (F.lit(0.8) * val).alias("buy_zone"),
        val.alias("attractive_zone"),
        (F.lit(1.2) * val).alias("tracking_zone"),
        F.when(high_close > F.lit(1.5) * val, high_close).otherwise(F.lit(1.5) * val)
        .alias("sell_zone"),
    )


def value_score(ratios: DataFrame, as_of: dt.date | None = None,
                rows: int = MAX_LOOKBACK) -> DataFrame:
    """Where today's P/E and P/B sit in their own history.

    Over each ticker's newest ``rows`` ratio rows (all of them, or those dated
    at or before ``as_of``), the mean and sample deviation of P/E and of P/B
    band the newest row's values (``band_points``); ``value`` is the mean of
    the two points and is never NULL.
    """
    src = ratios if as_of is None else up_to(ratios, as_of)
    recent = newest_rows(src.dropDuplicates(["ticker", "tradingdate"]),
                         ["ticker"], ["tradingdate"], rows)
    rn1 = F.col("rn") == 1
    stats = recent.groupBy("ticker").agg(
        F.max(F.when(rn1, F.col("rtd21"))).alias("pe"),
        F.avg("rtd21").alias("pe_mean"), F.stddev_samp("rtd21").alias("pe_sd"),
        F.max(F.when(rn1, F.col("rtd25"))).alias("pb"),
        F.avg("rtd25").alias("pb_mean"), F.stddev_samp("rtd25").alias("pb_sd"),
    )
    value = (band_points("pe", "pe_mean", "pe_sd") + band_points("pb", "pb_mean", "pb_sd")) / 2.0
    return stats.select("*", value.cast("double").alias("value")).withColumn(
        "value_grade", letter_grade("value"))


def profitability_valuation(statements: DataFrame, ratios: DataFrame, ticker_industry: DataFrame,
                            fewest: int = 3) -> DataFrame:
    """How dear each stock is for its return on equity, compared with its industry.

    ``statements`` are conformed quarters that were known on the business date, and
    ``ratios`` the latest ones on it.  ``roe`` is the net profit of the newest four
    calendar quarters, all of which must be there, over the newest equity.  A straight
    line through each level-2 industry's companies gives the price-to-book ratio that
    fits a company's ``roe``; ``premium`` is how far its own lies above.  No line goes
    through fewer than ``fewest`` companies or through equal returns.
    """
    number = F.col("year") * 4 + F.col("quarter")
    newest = F.max(number).over(Window.partitionBy("ticker"))
    year = statements.select("ticker", "net_profit", "equity", number.alias("number"), newest.alias("newest")).where(
        "number > newest - 4").groupBy("ticker").agg(
        F.count("net_profit").alias("quarters"), F.sum("net_profit").alias("profit"),
        F.max_by("equity", "number").alias("equity"))
    companies = (
        year.where("quarters = 4 AND equity > 0")
        .select("ticker", (F.col("profit") / F.col("equity")).alias("roe"))
        .join(ratios.where("pb > 0").select("ticker", "pb"), "ticker")
        .join(ticker_industry.where("l2_code <> ''").select("ticker", "l2_code"), "ticker"))
    fits = F.col("companies") >= fewest
    lines = companies.groupBy("l2_code").agg(
        F.count("*").alias("companies"), F.regr_slope("pb", "roe").alias("slope"), F.avg("roe").alias("mean_roe"),
        F.avg("pb").alias("mean_pb"), (F.min("roe") < F.max("roe")).alias("differ"))
    fitted = F.when(fits & F.col("differ"), F.col("mean_pb") + F.col("slope") * (F.col("roe") - F.col("mean_roe")))
    return companies.join(lines, "l2_code").withColumn("fitted_pb", fitted).select(
        "ticker", "l2_code", "companies", "roe", "pb", "fitted_pb",
        F.when(F.col("fitted_pb") > 0, F.col("pb") / F.col("fitted_pb") - 1.0).alias("premium"))
