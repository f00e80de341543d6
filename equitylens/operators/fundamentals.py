"""Quarterly fundamentals: sector-aware line items, growth rates and scores.

Statement windows partition by ticker (a ticker holds a few dozen quarters).
Repeated rows are removed first with a hash aggregate that Spark combines
map-side, so even a quarter delivered as a flood of copies is reduced before
any shuffle by ticker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import (
    clipped_growth_sql,
    growth_points,
    letter_grade,
    safe_div,
)
from equitylens.sources.conform import (
    STATEMENT_KEY,
    active_quarters,
    industry_levels,
    one_version_per_quarter,
)

# Level-2 industries whose statements carry sector-specific lines.
BANKS_L2, INSURERS_L2 = "8300", "8500"


def quarter_end() -> Column:
    """Last day of a statement row's calendar quarter."""
    year_start = F.make_date(F.col("yearreport"), F.lit(1), F.lit(1))
    return F.date_sub(F.add_months(year_start, F.col("lengthreport") * 3), 1)


def quarter_ended_by(as_of: dt.date) -> Column:
    """True for statement rows whose fiscal quarter ended on or before ``as_of``."""
    return quarter_end() <= F.lit(as_of)


def with_prior_year(df: DataFrame, items: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """Adds each item's value in the same ticker's row with the same period and
    the greatest earlier year (the same quarter of the prior available year,
    even across a gap).

    The window is partitioned by ticker alone and ordered by (period, year):
    the previous row holds the prior year when it has the same period.  This
    shares its partitioning with the other per-ticker steps.
    """
    w = Window.partitionBy("ticker").orderBy("lengthreport", "yearreport")
    same_period = F.lag("lengthreport").over(w) == F.col("lengthreport")
    return df.select("*", *[F.when(same_period, F.lag(c).over(w)).alias(f"{prefix}{c}")
                            for c in items])


def with_prior_quarter(df: DataFrame, items: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """Adds each item's value in the same ticker's previous available quarter."""
    w = Window.partitionBy("ticker").orderBy("yearreport", "lengthreport")
    return df.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in items])


def latest_quarter(df: DataFrame) -> DataFrame:
    """Each ticker's newest row by (year, period)."""
    w = Window.partitionBy("ticker").orderBy(F.col("yearreport").desc(),
                                             F.col("lengthreport").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sector_items(l2_code: Column) -> list[Column]:
    """Revenue and gross-profit lines by level-2 industry: operating income and
    net interest income for banks, insurance revenue and financial profit for
    insurers, net sales and gross profit otherwise."""
    return [
        F.when(l2_code == BANKS_L2, F.col("isb38")).when(l2_code == INSURERS_L2, F.col("isi64"))
        .otherwise(F.col("isa3")).alias("netsale"),
        F.when(l2_code == BANKS_L2, F.col("isb27")).when(l2_code == INSURERS_L2, F.col("isi100"))
        .otherwise(F.col("isa5")).alias("gross_profit"),
        F.col("isa20").alias("net_profit"),
        F.col("isa16").alias("profit_before_tax"),
        F.col("bsa78").alias("equity"),
    ]


GROWTH_ITEMS = ("netsale", "net_profit", "equity", "gross_profit", "profit_before_tax")


def growth_rate(x: Column, prior: Column) -> Column:
    """``x / p - 1`` with ``p`` the prior value, or ``x`` itself when there is
    no prior value; NULL when ``x`` is NULL or ``p`` is 0."""
    return safe_div(x, F.coalesce(prior, x)) - 1.0


def company_quarters(income: DataFrame, balance: DataFrame, organizations: DataFrame,
                     industries: DataFrame) -> DataFrame:
    """Every active quarter with both statements and a known industry: the five
    sector-aware items under the level-2 industry's code and name."""
    inc = active_quarters(income)
    bal = active_quarters(balance).select(*STATEMENT_KEY, "bsa78")
    levels = industry_levels(industries).select("icbcode", "l2_code", "l2_name")
    return (inc.join(bal, list(STATEMENT_KEY), "inner")
            .join(organizations.select("ticker", "icbcode"), "ticker", "inner")
            .join(levels, "icbcode", "inner")
            .select(*STATEMENT_KEY, "l2_code", "l2_name", *sector_items(F.col("l2_code"))))


def stock_growth(income: DataFrame, balance: DataFrame, organizations: DataFrame,
                 industries: DataFrame, basis: str = "yoy") -> DataFrame:
    """Growth of five sector-aware items for every active quarter.

    ``basis="yoy"`` compares with the same quarter of the ticker's prior
    available year; ``basis="qoq"`` with its previous available quarter.  No
    company's result depends on another company.  Returns ticker, yearreport,
    lengthreport, the five rates and the level-2 industry code and name.
    """
    rows = company_quarters(income, balance, organizations, industries)
    if basis == "yoy":
        rows = with_prior_year(rows, GROWTH_ITEMS)
    elif basis == "qoq":
        rows = with_prior_quarter(rows, GROWTH_ITEMS)
    else:
        raise ValueError(f"basis must be 'yoy' or 'qoq', not {basis!r}")
    return rows.select(
        "ticker", "yearreport", "lengthreport",
        *[growth_rate(F.col(c), F.col(f"prior_{c}")).alias(c) for c in GROWTH_ITEMS],
        F.col("l2_code").alias("icbcode"), F.col("l2_name").alias("icbname"),
    )


def industry_growth(income: DataFrame, balance: DataFrame, organizations: DataFrame,
                    industries: DataFrame) -> DataFrame:
    """Year-on-year growth of each level-2 industry's total sales, net profit and
    equity per quarter.

    Totals take only companies that have the item in both years, so a company that
    starts or stops reporting causes no growth; ``companies`` counts them all.  NULL
    when no company has both, or their earlier total is 0.
    """
    items = ("netsale", "net_profit", "equity")
    rows = with_prior_year(company_quarters(income, balance, organizations, industries), items)

    def growth(item: str) -> Column:
        both = F.col(item).isNotNull() & F.col(f"prior_{item}").isNotNull()
        now, before = (F.sum(F.when(both, F.col(c))) for c in (item, f"prior_{item}"))
        return (safe_div(now, before) - 1.0).alias(f"icb_{item}")

    return rows.groupBy(F.col("l2_code").alias("icbcode"), F.col("l2_name").alias("icbname"),
                        "yearreport", "lengthreport").agg(
        F.count(F.lit(1)).alias("companies"), *[growth(x) for x in items])


def balance_growth(balance: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Growth (in percent) of total assets and paid-in capital in each
    ticker's latest quarter against the same quarter of the prior available
    year.  Rows of every status take part; where a quarter has an active and a
    superseded version the active one is used.  ``as_of`` keeps only quarters
    that ended by that date."""
    bal = balance if as_of is None else balance.where(quarter_ended_by(as_of))
    rows = with_prior_year(one_version_per_quarter(bal), ["bsa53", "bsa80"])
    latest = latest_quarter(rows)

    def pct(cur: str) -> Column:
        prior = F.col(f"prior_{cur}")
        return F.when(prior.isNotNull(), F.lit(100.0) * (safe_div(cur, prior) - 1.0))

    return latest.select(
        "ticker", "yearreport", "lengthreport",
        pct("bsa53").alias("total_assets_growth"),
        pct("bsa80").alias("paid_in_capital_growth"),
    )


INCOME_ITEMS = ("isa3", "isa5", "isa16", "isb27", "isb38", "isi64", "isi100")
BALANCE_ITEMS = ("bsa53", "bsa80")


def growth_score(income: DataFrame, balance: DataFrame,
                 as_of: dt.date | None = None) -> DataFrame:
    """Fundamental growth score from each ticker's latest quarter.

    Every line is compared with the same quarter of the prior available year
    (``clipped_growth``) and converted to points (``growth_points``).  The
    score is ``(P1 + P2 + P(pre-tax profit) + P(total assets) +
    2 P(paid-in capital)) / 6``, where P1 and P2 are the income row's
    sector lines: operating income and net interest income for banks (NH),
    insurance revenue and financial profit for insurers (BH), net sales and
    gross profit otherwise.  Any NULL term gives NULL.  The latest income
    and balance quarters may differ.  ``as_of`` keeps only quarters that ended
    by that date.
    """
    if as_of is not None:
        income = income.where(quarter_ended_by(as_of))
        balance = balance.where(quarter_ended_by(as_of))
    inc = latest_quarter(with_prior_year(one_version_per_quarter(income),
                                         INCOME_ITEMS))
    bal = latest_quarter(with_prior_year(one_version_per_quarter(balance),
                                         BALANCE_ITEMS))
    return scored_growth(inc.join(bal.drop("yearreport", "lengthreport", "status"), "ticker"), ["ticker"])


def quarter_points(statements: DataFrame, items: Sequence[str], lag_days: int) -> DataFrame:
    """Every quarter of one statement table with its items and their prior values,
    from the day it is known (``tradingdate``: ``lag_days`` after the quarter's end)
    to the day before the ticker's next quarter is (``valid_until``)."""
    rows = with_prior_year(one_version_per_quarter(statements), items)
    known = F.date_add(quarter_end(), lag_days)
    w = Window.partitionBy("ticker").orderBy("yearreport", "lengthreport")
    return rows.withColumns({"tradingdate": known, "valid_until": F.date_sub(F.lead(known).over(w), 1)})


def scored_growth(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Growth score and grade from rows holding a ticker's latest income and balance
    items with their prior values."""
    points = rows.select(*keys, "comtypecode", *[
        growth_points(f"({clipped_growth_sql(c, f'prior_{c}')})").alias(f"p_{c}")
        for c in (*INCOME_ITEMS, *BALANCE_ITEMS)])
    t = F.col("comtypecode")
    p1 = (F.when(t == "NH", F.col("p_isb38")).when(t == "BH", F.col("p_isi64"))
          .otherwise(F.col("p_isa3")))
    p2 = (F.when(t == "NH", F.col("p_isb27")).when(t == "BH", F.col("p_isi100"))
          .otherwise(F.col("p_isa5")))
    total = p1 + p2 + F.col("p_isa16") + F.col("p_bsa53") + F.lit(2) * F.col("p_bsa80")
    return points.select(
        *keys, "comtypecode",
        (total.cast("double") / F.lit(6.0)).alias("growth"),
    ).withColumn("growth_grade", letter_grade("growth"))
