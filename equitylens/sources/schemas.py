"""Declared schemas of the raw inputs.

Column names are the vendor's coded names.  Each field may list alternative
source spellings; the price feed, for one, has been delivered with its volume
column named ``"Volume "`` (capitalised, with a trailing space).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
F8 = T.DoubleType()
I4 = T.IntegerType()
I8 = T.LongType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STOCK_PRICES = _schema(
    ("ticker", S), ("tradingdate", D), ("openprice", F8), ("highestprice", F8),
    ("lowestprice", F8), ("closeprice", F8), ("volume", I8), ("updated_at", TS),
)

_QUOTE_PLAIN = (
    ("openprice", F8), ("highestprice", F8), ("lowestprice", F8), ("closeprice", F8),
)
_QUOTE_ADJUSTED = (
    ("openpriceadjusted", F8), ("highestpriceadjusted", F8),
    ("lowestpriceadjusted", F8), ("closepriceadjusted", F8),
)
ADJUSTED_QUOTES = _schema(
    ("ticker", S), ("tradingdate", D), *_QUOTE_ADJUSTED, *_QUOTE_PLAIN,
    ("totalmatchvolume", I8), ("status", I4),
)
PLAIN_QUOTES = _schema(
    ("ticker", S), ("tradingdate", D), *_QUOTE_PLAIN,
    ("totalmatchvolume", I8), ("status", I4),
)

DAILY_RATIOS = _schema(
    ("ticker", S), ("tradingdate", D), ("rtd3", F8), ("rtd5", F8), ("rtd7", F8),
    ("rtd11", F8), ("rtd14", F8), ("rtd21", F8), ("rtd25", F8), ("rtd30", F8),
)

INCOME_STATEMENTS = _schema(
    ("ticker", S), ("yearreport", I4), ("lengthreport", I4), ("comtypecode", S),
    ("status", I4), ("isa3", F8), ("isa5", F8), ("isa16", F8), ("isa20", F8),
    ("isb27", F8), ("isb38", F8), ("isi64", F8), ("isi100", F8),
)

BALANCE_SHEETS = _schema(
    ("ticker", S), ("yearreport", I4), ("lengthreport", I4), ("status", I4),
    ("bsa53", F8), ("bsa78", F8), ("bsa80", F8),
)

ORGANIZATIONS = _schema(
    ("ticker", S), ("organname", S), ("comtypecode", S), ("icbcode", S),
    ("comgroupcode", S), ("listingdate", D),
)

ICB_INDUSTRIES = _schema(
    ("icbcode", S), ("icbname", S), ("icblevel", I4), ("icbcodepath", S),
    ("icbnamepath", S),
)

INDUSTRY_INDEXES = _schema(
    ("icbcode", S), ("comgroupcode", S), ("tradingdate", D), ("closeindex", F8),
    ("totalmatchvolume", F8),
)

INDUSTRY_RATIOS = _schema(
    ("icbcode", S), ("comgroupcode", S), ("tradingdate", D), ("rsd11", F8),
    ("rsd21", F8), ("rsd25", F8), ("rsd30", F8), ("rsd36", F8),
)

# Table name -> declared schema.
RAW_TABLES: dict[str, T.StructType] = {
    "stock_prices": STOCK_PRICES,
    "hose_quotes": ADJUSTED_QUOTES,
    "hnx_quotes": ADJUSTED_QUOTES,
    "upcom_quotes": PLAIN_QUOTES,
    "daily_ratios": DAILY_RATIOS,
    "income_statements": INCOME_STATEMENTS,
    "balance_sheets": BALANCE_SHEETS,
    "organizations": ORGANIZATIONS,
    "icb_industries": ICB_INDUSTRIES,
    "industry_indexes": INDUSTRY_INDEXES,
    "industry_ratios": INDUSTRY_RATIOS,
}

# Alternative source spellings of declared columns, per table.
ALIASES: dict[str, dict[str, tuple[str, ...]]] = {
    "stock_prices": {"volume": ("Volume ",)},
}
