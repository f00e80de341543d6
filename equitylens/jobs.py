"""One function per published result: ``name(spark, root, ...) -> DataFrame``.

``root`` is the folder holding the raw tables as ``<table>.parquet``.  Each
function reads only the tables it needs, with declared schemas.  Results that
are published tables (the conformed inputs, the whole-history indicator and
growth tables, the rating's date slice, the streamed tables, the refresh) are
written under ``out`` (default: a fresh folder below the cluster's shared
checkpoint folder) and returned as read back; the others are returned lazily.
Nothing is collected to the driver.  Business dates default to
``settings.BUSINESS_DATE`` and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.operators import (
    distribution, fundamentals, market, quality, risk, series, snapshots, valuation,
)
from equitylens.operators.indicators import rolling_price_stats, stock_snapshot
from equitylens.plans import backtest, industry, publish, rating, stock
from equitylens.plans.backfill import (
    industry_overview_history,
    liquidity_rank_history as liquidity_history,
    stock_overview_history,
    stock_rating_history,
)
from equitylens.plans.refresh import daily_refresh as run_refresh
from equitylens.settings import BUSINESS_DATE, checkpointed, scratch_path
from equitylens.sources import conform as cf
from equitylens.sources.sinks import overwrite_table, read_snapshot, replace_snapshot
from equitylens.sources.tables import Inputs
from equitylens.streaming import deliveries as streams, matching, monthly, silence

BACKFILL_START = dt.date(2024, 12, 2)


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs.from_parquet(spark, root)


def _feeds(inp: Inputs) -> dict[str, DataFrame]:
    return {ex: inp.table(t) for ex, t in cf.FEED_TABLES.items()}


def _bars(inp: Inputs) -> DataFrame:
    return cf.bars_as_stored(inp.stock_prices)


def _published(df: DataFrame, out: str, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``out`` with ``df`` and read it back."""
    path = overwrite_table(df, f"{out.rstrip('/')}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else scratch_path(spark, name)


# --- conforming -------------------------------------------------------------

def conform_price_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean bars table and the quarantine side table (rejected
    latest deliveries with their reason) under ``out``; return the bars."""
    out = _out(spark, out, "price-bars")
    reviewed = checkpointed(cf.reviewed_deliveries(_inputs(spark, root).stock_prices))
    overwrite_table(cf.quarantined_bars(reviewed), f"{out}/quarantine")
    return _published(cf.accepted_bars(reviewed), out, "bars")


def price_bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Latest deliveries set aside as unusable, with the reason."""
    return cf.quarantined_bars(cf.reviewed_deliveries(_inputs(spark, root).stock_prices))


def conform_daily_ratios(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the readable ratios table under ``out`` and return it."""
    out = _out(spark, out, "ratios")
    return _published(cf.conform_daily_ratios(_inputs(spark, root).daily_ratios), out, "ratios")


def conform_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the aligned statements table and a report of quarter keys with
    several distinct active rows under ``out``; return the statements."""
    inp = _inputs(spark, root)
    out = _out(spark, out, "statements")
    report = cf.conflicting_active_rows(inp.income_statements, "income").unionByName(
        cf.conflicting_active_rows(inp.balance_sheets, "balance"))
    overwrite_table(report, f"{out}/conflicting_active_rows")
    return _published(cf.align_statements(inp.income_statements, inp.balance_sheets),
                      out, "statements")


def consolidate_exchange_quotes(spark: SparkSession, root: str,
                                as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return cf.exchange_quotes(_feeds(_inputs(spark, root)), as_of)


def ticker_industry_level2(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return cf.ticker_industry_level2(inp.organizations, inp.icb_industries)


# --- per-bar indicators -----------------------------------------------------

def stock_ema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the smoothed-price table under ``out`` and return it."""
    df = stock.stock_ema(_bars(_inputs(spark, root)))
    return _published(df, _out(spark, out, "stock-ema"), "stock_ema")


def stock_rsi(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the RSI table under ``out`` and return it."""
    df = stock.stock_rsi(_bars(_inputs(spark, root)))
    return _published(df, _out(spark, out, "stock-rsi"), "stock_rsi")


def industry_ema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the smoothed industry-index table under ``out`` and return it."""
    inp = _inputs(spark, root)
    df = industry.industry_ema(inp.industry_indexes, inp.icb_industries)
    return _published(df, _out(spark, out, "industry-ema"), "industry_ema")


def rolling_indicator_history(spark: SparkSession, root: str) -> DataFrame:
    return rolling_price_stats(_bars(_inputs(spark, root)))


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-hour bars of the tickers that deliver snapshots during the day."""
    return snapshots.intraday_bars(_inputs(spark, root).stock_prices)


def price_distribution(spark: SparkSession, root: str, first: dt.date = dt.date(2015, 1, 1),
                       last: dt.date = dt.date(2024, 12, 1), out: str | None = None) -> DataFrame:
    """Write the monthly price summaries under ``out``; return each ticker's price
    quantiles from the month of ``first`` to that of ``last``, read from them."""
    summaries = distribution.monthly_price_summaries(_inputs(spark, root).stock_prices)
    stored = _published(summaries, _out(spark, out, "price-summaries"), "monthly_price_summaries")
    return distribution.price_distribution(stored, first, last)


# --- the market day by day --------------------------------------------------

def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Rising and falling stocks, new highs and lows per day, industry and market."""
    return market.market_breadth(cf.conform_price_bars(_inputs(spark, root).stock_prices),
                                 ticker_industry_level2(spark, root))


def industry_price_index(spark: SparkSession, root: str) -> DataFrame:
    """A daily price index of each level-2 industry from its companies' bars."""
    inp = _inputs(spark, root)
    return market.industry_price_index(cf.conform_price_bars(inp.stock_prices), cf.conform_daily_ratios(inp.daily_ratios),
                                       ticker_industry_level2(spark, root))


# --- business-date series ---------------------------------------------------

def last_n_bars(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                n: int = 400) -> DataFrame:
    return series.last_n_bars(_bars(_inputs(spark, root)), as_of, n)


def latest_bar_as_of(spark: SparkSession, root: str,
                     as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return series.latest_bar_as_of(_bars(_inputs(spark, root)), as_of)


def _snapshot(inp: Inputs, as_of: dt.date) -> DataFrame:
    return stock_snapshot(_bars(inp), as_of)


def trailing_price_stats(spark: SparkSession, root: str,
                         as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return stock.trailing_price_stats(_snapshot(_inputs(spark, root), as_of))


def stock_signals(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return stock.stock_signals(_snapshot(_inputs(spark, root), as_of))


def stock_rsi_as_of(spark: SparkSession, root: str,
                    as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return stock.stock_rsi_as_of(_snapshot(_inputs(spark, root), as_of))


def stock_risk_profile(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    """Volatility, deepest fall and beta of each stock over its last 240 bars."""
    inp = _inputs(spark, root)
    return risk.stock_risk_profile(cf.conform_price_bars(inp.stock_prices), ticker_industry_level2(spark, root),
                                   cf.industry_series(inp.industry_indexes), as_of)


def stale_tickers(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return quality.stale_tickers(_bars(_inputs(spark, root)), as_of)


def _market_inputs(inp: Inputs, as_of: dt.date) -> DataFrame:
    snap = stock.with_signals(_snapshot(inp, as_of))
    return stock.market_rank_inputs(snap, valuation.latest_stock_ratios(inp.daily_ratios, as_of))


MARKET_SCORE_COLUMNS = ("ticker", "liquidity", "marcap_rank", "uptrend_rank", "accumulate_rank",
                        "buy_point", "cash_flow_rank", "cash_flow_momentum_rank")


def market_rank_scores(spark: SparkSession, root: str,
                       as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock.market_rank_scores(_market_inputs(inp, as_of)).select(*MARKET_SCORE_COLUMNS)


def approx_market_rank_scores(spark: SparkSession, root: str,
                              as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock.market_rank_scores(_market_inputs(inp, as_of), approximate=True).select(
        *MARKET_SCORE_COLUMNS)


def universe_size(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    priced = (series.up_to(inp.stock_prices, as_of).select("ticker").distinct()
              .agg(F.count(F.lit(1)).alias("priced_tickers")))
    quoted = rating.quoted_universe(_feeds(inp), as_of)
    level2 = industry.level2_total(inp.icb_industries).select(
        F.col("total").alias("level2_industries"))
    return priced.crossJoin(quoted).crossJoin(level2).select(
        F.lit(as_of).alias("tradingdate"), "priced_tickers", "quoted_tickers",
        "level2_industries")


# --- valuation --------------------------------------------------------------

def latest_stock_ratios(spark: SparkSession, root: str,
                        as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return valuation.latest_stock_ratios(_inputs(spark, root).daily_ratios, as_of)


def latest_industry_ratios(spark: SparkSession, root: str,
                           as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return valuation.latest_industry_ratios(_inputs(spark, root).industry_ratios, as_of)


def sector_multiple(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return valuation.sector_multiple(inp.daily_ratios, inp.organizations, as_of)


def fair_value_zones(spark: SparkSession, root: str,
                     as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock.fair_value(_snapshot(inp, as_of), inp.daily_ratios, inp.organizations,
                            as_of).select("ticker", "close", "stock_valuation", "buy_zone",
                                          "attractive_zone", "tracking_zone", "sell_zone")


def value_score(spark: SparkSession, root: str) -> DataFrame:
    return valuation.value_score(_inputs(spark, root).daily_ratios)


def point_in_time_value_score(spark: SparkSession, root: str,
                              as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return valuation.value_score(_inputs(spark, root).daily_ratios, as_of)


#: Days after a quarter's end by which its statements are known.
PUBLISHING_LAG = dt.timedelta(45)


def profitability_valuation(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    """Price-to-book of each stock against what its industry pays for its profitability."""
    inp = _inputs(spark, root)
    known = fundamentals.quarter_ended_by(as_of - PUBLISHING_LAG)
    return valuation.profitability_valuation(
        cf.align_statements(inp.income_statements.where(known), inp.balance_sheets.where(known)),
        valuation.latest_stock_ratios(inp.daily_ratios, as_of), ticker_industry_level2(spark, root))


# --- fundamentals -----------------------------------------------------------

def stock_growth(spark: SparkSession, root: str, now: dt.datetime | None = None,
                 out: str | None = None) -> DataFrame:
    """Overwrite the stock growth table under ``out`` and return it.
    ``now`` fixes the creation and update times (default: the run's clock)."""
    inp = _inputs(spark, root)
    growth = fundamentals.stock_growth(inp.income_statements, inp.balance_sheets,
                                       inp.organizations, inp.icb_industries, basis="yoy")
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    zero = F.lit(0.0)
    df = growth.select(
        "*", zero.alias("icb_netsale"), zero.alias("icb_net_profit"), zero.alias("icb_equity"),
        stamp.alias("createdate"), stamp.alias("updatedate"))
    return _published(df, _out(spark, out, "stock-growth"), "stock_growth")


def stock_growth_qoq(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return fundamentals.stock_growth(inp.income_statements, inp.balance_sheets,
                                     inp.organizations, inp.icb_industries, basis="qoq")


def industry_growth(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return fundamentals.industry_growth(inp.income_statements, inp.balance_sheets,
                                        inp.organizations, inp.icb_industries)


def balance_growth(spark: SparkSession, root: str) -> DataFrame:
    return fundamentals.balance_growth(_inputs(spark, root).balance_sheets)


def growth_score(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return fundamentals.growth_score(inp.income_statements, inp.balance_sheets)


# --- industry ---------------------------------------------------------------

INDUSTRY_SIGNAL_COLUMNS = ("icbcode", "icbname", "closeindex", "average_index_10d",
                           "stddev_close_index", "barindex", "uptrend", "accumulate_point",
                           "cash_flow", "icblevel")


def industry_signals(spark: SparkSession, root: str,
                     as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return industry.industry_signals(inp.industry_indexes, inp.icb_industries, as_of).select(
        *INDUSTRY_SIGNAL_COLUMNS)


def industry_peer_ranks(spark: SparkSession, root: str,
                        as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    signals = industry.industry_signals(inp.industry_indexes, inp.icb_industries, as_of)
    ratios = valuation.latest_industry_ratios(inp.industry_ratios, as_of)
    return industry.industry_peer_ranks(signals, ratios, inp.icb_industries).select(
        "icbcode", "icblevel", "marcap", "pe", "pb", "dividend_yield", "ev_ebitda",
        "liquidity", "marcap_rank", "uptrend_rank", "buy_point", "cash_flow_rank")


def industry_overview(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                      now: dt.datetime | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return industry.industry_overview(inp.industry_indexes, inp.industry_ratios,
                                      inp.icb_industries, as_of, now)


# --- stock overview and rating ----------------------------------------------

def stock_overview(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock.stock_overview(_bars(inp), inp.daily_ratios, inp.organizations,
                                fundamentals.balance_growth(inp.balance_sheets), as_of)


def point_in_time_overview(spark: SparkSession, root: str,
                           as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    """The stock overview as it could have been computed on ``as_of``: balance
    growth from quarters that ended by then (prices and ratios are already
    cut at the date), for honest reruns of past dates."""
    inp = _inputs(spark, root)
    return stock.stock_overview(_bars(inp), inp.daily_ratios, inp.organizations,
                                fundamentals.balance_growth(inp.balance_sheets, as_of), as_of)


def chaikin_money_flow(spark: SparkSession, root: str,
                       as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return rating.chaikin_money_flow(_feeds(_inputs(spark, root)), as_of)


def _momentum(inp: Inputs, as_of: dt.date) -> DataFrame:
    return rating.momentum_score(_snapshot(inp, as_of),
                                 rating.chaikin_money_flow(_feeds(inp), as_of))


def momentum_score(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE) -> DataFrame:
    return _momentum(_inputs(spark, root), as_of)


def _composite(inp: Inputs, as_of: dt.date, point_in_time: bool,
               today: dt.date | None) -> DataFrame:
    cut = as_of if point_in_time else None
    feeds = _feeds(inp)
    return rating.rating_from_snapshot(
        _snapshot(inp, as_of), rating.chaikin_money_flow(feeds, as_of),
        fundamentals.growth_score(inp.income_statements, inp.balance_sheets, cut),
        valuation.value_score(inp.daily_ratios, cut),
        rating.quoted_universe(feeds, as_of), as_of, today)


def composite_rating(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                     today: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Replace date ``as_of``'s slice of the rating table under ``out``
    (creating the table if absent) and return that slice."""
    rating_df = _composite(_inputs(spark, root), as_of, False, today)
    path = f"{_out(spark, out, 'rating')}/composite_rating"
    replace_snapshot(rating_df, path, as_of)
    return (read_snapshot(spark, path, rating_df.schema)
            .where(F.col("tradingdate") == F.lit(as_of)).select(*rating_df.columns))


def stock_rating(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                 today: dt.date | None = None) -> DataFrame:
    return rating.stock_rating(_composite(_inputs(spark, root), as_of, False, today))


def point_in_time_rating(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                         today: dt.date | None = None) -> DataFrame:
    return _composite(_inputs(spark, root), as_of, True, today)


# --- feed monitoring --------------------------------------------------------

def price_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_feed_quality(_inputs(spark, root).stock_prices)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(_inputs(spark, root).stock_prices)


def exchange_transfers(spark: SparkSession, root: str) -> DataFrame:
    return quality.exchange_transfers(_feeds(_inputs(spark, root)))


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return quality.statement_restatements(inp.income_statements, inp.balance_sheets)


def bar_quote_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return quality.bar_quote_reconciliation(cf.conform_price_bars(inp.stock_prices),
                                            cf.exchange_quotes(_feeds(inp)))


def restated_snapshots(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                       end: dt.date = BUSINESS_DATE) -> DataFrame:
    """Published figures of a range of dates that later deliveries have changed."""
    return snapshots.restated_snapshots(_inputs(spark, root).stock_prices, start, end)


# --- published snapshots ----------------------------------------------------

def _published_slice(df: DataFrame, out: str, name: str, as_of: dt.date) -> DataFrame:
    """Replace date ``as_of``'s slice of table ``name`` under ``out`` and read it back."""
    path = f"{out.rstrip('/')}/{name}"
    replace_snapshot(df, path, as_of)
    return read_snapshot(df.sparkSession, path, df.schema).where(
        F.col("tradingdate") == F.lit(as_of)).select(*df.columns)


def stock_overview_columns(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                           out: str | None = None) -> DataFrame:
    """Replace the date's slice of the published stock overview and return it."""
    return _published_slice(stock_overview(spark, root, as_of), _out(spark, out, "stock-overview"),
                            "stock_overview", as_of)


def stock_rating_columns(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                         out: str | None = None, today: dt.date | None = None) -> DataFrame:
    """Replace the date's slice of the published stock rating and return it."""
    return _published_slice(stock_rating(spark, root, as_of, today), _out(spark, out, "stock-rating"),
                            "stock_rating", as_of)


def industry_overview_columns(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                              out: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Replace the date's slice of the published industry overview and return it."""
    return _published_slice(industry_overview(spark, root, as_of, now), _out(spark, out, "industry-overview"),
                            "industry_overview", as_of)


def _database(spark: SparkSession) -> str:
    """A fresh catalog database whose tables lie in the shared scratch folder."""
    path = scratch_path(spark, "published")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{path}'")
    return name


def publish_date_range(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                       end: dt.date = BUSINESS_DATE, database: str | None = None) -> DataFrame:
    """Publish the three daily snapshots of each trading day in a range to catalog
    tables of ``database`` (default: a fresh one); rows and mean scores read back."""
    return publish.publish_date_range(_inputs(spark, root), start, end, database or _database(spark))


#: Last day that ``published_rows_as_of`` publishes when it is given no database.
PUBLISHED_UNTIL = dt.date(2024, 12, 24)


def published_rows_as_of(spark: SparkSession, root: str, as_of: dt.date = BUSINESS_DATE,
                         database: str | None = None) -> DataFrame:
    """What a dashboard shows for a date: each ticker's newest published rows in
    ``database``.  Without one, a range that reaches beyond the date is published first."""
    if database is None:
        database = _database(spark)
        publish.publish_date_range(_inputs(spark, root), BACKFILL_START, PUBLISHED_UNTIL, database)
    return publish.published_rows_as_of(spark, database, ticker_industry_level2(spark, root), as_of)


def rating_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Later returns by rating grade, for ratings at every month's end."""
    return backtest.rating_backtest(_inputs(spark, root))


# --- many dates in one run --------------------------------------------------

def liquidity_rank_history(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                           end: dt.date = BUSINESS_DATE) -> DataFrame:
    return liquidity_history(_bars(_inputs(spark, root)), start, end)


def stock_overview_backfill(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                            end: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock_overview_history(inp, start, end)


def industry_overview_backfill(spark: SparkSession, root: str,
                               start: dt.date = BACKFILL_START,
                               end: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return industry_overview_history(inp, start, end)


def stock_rating_backfill(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                          end: dt.date = BUSINESS_DATE) -> DataFrame:
    inp = _inputs(spark, root)
    return stock_rating_history(inp, start, end)


# --- refresh ----------------------------------------------------------------

def daily_refresh(spark: SparkSession, root: str, out: str | None = None,
                  as_of: dt.date = BUSINESS_DATE, bucketed_table: str | None = None
                  ) -> DataFrame:
    """Produce all seven results for ``as_of`` under ``out`` (default: a fresh
    folder below the cluster's shared checkpoint folder) and return, per
    result, where it lies and the rows and dates read back from there.
    ``bucketed_table`` saves the de-duplicated bars as a catalog table bucketed
    by ticker, so the per-ticker windows read them without a shuffle."""
    return run_refresh(_inputs(spark, root), as_of, out, bucketed_table=bucketed_table)


# --- streams ----------------------------------------------------------------

# Each keeps its table and its progress under ``out`` (default: a fresh folder
# below the shared checkpoint folder).  Called again with the same ``out``, it
# reads only the files that have arrived since.

def _source(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def price_bars_upsert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the price deliveries of ``root`` into a bars table and return the
    table's usable bars."""
    out = _out(spark, out, "bars-stream")
    streams.price_bars_upsert_stream(spark, _source(root, "stock_prices"), f"{out}/bars",
                                     f"{out}/checkpoint")
    return streams.read_bars(spark, f"{out}/bars")


def stock_indicator_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the price deliveries of ``root`` into an indicator table and
    return it."""
    out = _out(spark, out, "indicator-stream")
    streams.stock_indicator_stream(spark, _source(root, "stock_prices"), f"{out}/bars",
                                   f"{out}/indicators", f"{out}/checkpoint")
    return streams.read_indicators(spark, f"{out}/indicators")


def quote_feed_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the three exchange feeds of ``root`` into the consolidated quote
    table and return it."""
    out = _out(spark, out, "quote-stream")
    sources = {exchange: _source(root, table) for exchange, table in cf.FEED_TABLES.items()}
    streams.quote_feed_stream(spark, sources, f"{out}/quotes", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/quotes").select(*streams.QUOTE_COLUMNS)


def bars_stream_compaction(spark: SparkSession, root: str, out: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream the price deliveries of ``root`` into a bars table kept by month,
    merge its small files and return the table's usable bars.  Under a given
    ``out`` others may be reading, so replaced files stay for a day."""
    keep = dt.timedelta(0) if out is None else dt.timedelta(days=1)
    out = _out(spark, out, "monthly-bars")
    monthly.monthly_bars_stream(spark, _source(root, "stock_prices"), f"{out}/bars",
                                f"{out}/checkpoint", files_per_batch, keep=keep)
    return monthly.read_bars(spark, f"{out}/bars")


def silent_ticker_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Watch the price deliveries of ``root`` for tickers that fall silent; return all
    silences.  The alerts as they were raised lie under ``out``."""
    out = _out(spark, out, "silent-tickers")
    silence.silent_ticker_stream(spark, _source(root, "stock_prices"), f"{out}/silences", f"{out}/checkpoint")
    return silence.read_silences(spark, f"{out}/silences")


def quote_delivery_match_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match the exchange quotes of ``root`` with the price deliveries as both arrive;
    quotes without a delivery in time have none."""
    out = _out(spark, out, "quote-matches")
    quotes = {exchange: _source(root, table) for exchange, table in cf.FEED_TABLES.items()}
    matching.quote_delivery_match_stream(spark, _source(root, "stock_prices"), quotes, f"{out}/matches", f"{out}/checkpoint")
    return matching.read_matches(spark, f"{out}/matches", cf.exchange_quotes(_feeds(_inputs(spark, root))))
