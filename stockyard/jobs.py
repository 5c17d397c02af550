"""Every job and report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the warehouse and staging tables as
``<name>.parquet``. Each function reads only what it needs and returns a DataFrame. Most run
nothing until the caller acts on it; jobs that number rows write the partitioned rows to the
checkpoint folder first, and jobs that write files or tables do so before they return.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.operators import history, indicators
from stockyard.operators.constraints import star_violations
from stockyard.plans import checks, extract, loads, reports, trends, warehouse
from stockyard.session import checkpoint_subdir
from stockyard.streaming import payloads as stream_payloads
from stockyard.streaming import quotes as stream_quotes
from stockyard.sources import exports, payloads, universe
from stockyard.sources.staging import write_and_read_back
from stockyard.tables import TableSet


def _as_files(rows: DataFrame, name: str) -> DataFrame:
    """Write a staging export to a new folder of the shared file system; the rows as its files hold them."""
    return write_and_read_back(rows, checkpoint_subdir(rows.sparkSession, f"{name}-{uuid.uuid4().hex}"))


def _as_snapshot(rows: DataFrame, name: str) -> DataFrame:
    """Write the new state of a table to a new folder of the shared file system and read it."""
    path = checkpoint_subdir(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _t(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


# Reports ---------------------------------------------------------------------------------

def sector_breakdown(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sector_breakdown(t.daily_stock, t.company_dim)


def sector_breakdown_approx(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sector_breakdown(t.daily_stock, t.company_dim, approximate=True)


def latest_snapshot(spark, tables_dir) -> DataFrame:
    return reports.latest_prices(_t(spark, tables_dir).daily_stock)


def latest_per_company(spark, tables_dir) -> DataFrame:
    return reports.latest_statements(_t(spark, tables_dir).financial_facts)


def market_cap_ranking(spark, tables_dir, n: int = 50) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.market_cap_ranking(t.daily_stock, t.company_dim, n)


def companies_with_market_cap(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.companies_with_market_cap(t.company_dim, t.daily_stock)


def latest_financials(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.latest_financials(t.financial_facts, t.company_dim)


def sector_analysis(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sector_analysis(t.daily_stock, t.financial_facts, t.company_dim)


def sector_performance(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sector_performance(t.financial_facts, t.valuation_facts, t.company_dim)


def sector_list(spark, tables_dir) -> DataFrame:
    return reports.sector_list(_t(spark, tables_dir).company_dim)


def company_directory(spark, tables_dir, sector: str | None = None) -> DataFrame:
    return reports.company_directory(_t(spark, tables_dir).company_dim, sector)


def company_list(spark, tables_dir) -> DataFrame:
    return reports.company_list(_t(spark, tables_dir).company_dim)


def market_cap_ranking_history(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.market_cap_ranking_history(t.daily_stock, t.company_dim)


def yoy_revenue_growth(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.yoy_revenue_growth(t.financial_facts, t.company_dim)


def top_revenue(spark, tables_dir, n: int = 20) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.top_revenue(t.financial_facts, t.company_dim, n)


def price_history(spark, tables_dir, ticker: str | None = None, n: int = 100) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.price_history(t.daily_stock, t.company_dim, ticker, n)


def stale_tickers(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.stale_tickers(t.daily_stock, t.company_dim)


def latest_valuations(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.latest_valuations(t.valuation_facts, t.company_dim)


def format_report(spark, tables_dir) -> DataFrame:
    """The top-revenue report with its display columns, as the console prints it."""
    t = _t(spark, tables_dir)
    return reports.console_reports(t.daily_stock, t.financial_facts, t.company_dim)["top_revenue"]


# Indicators and history ------------------------------------------------------------------

def moving_averages(spark, tables_dir) -> DataFrame:
    rows = indicators.with_moving_averages(_t(spark, tables_dir).daily_stock)
    return rows.select("stock_fact_key", "MovingAvg50", "MovingAvg200")


def rsi(spark, tables_dir, period: int = 14) -> DataFrame:
    return indicators.with_rsi(_t(spark, tables_dir).daily_stock, period).select("stock_fact_key", "RSI")


def backfill_price_indicators(spark, tables_dir) -> DataFrame:
    filled = _as_snapshot(indicators.backfill_indicators(_t(spark, tables_dir).daily_stock), "daily_stock")
    return filled.select("stock_fact_key", "date_key", "company_key", "close_price", "moving_avg_50",
                         "moving_avg_200", "rsi")


def company_as_of(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    rows = t.daily_stock.select("stock_fact_key", "company_key", "date_key")
    return history.company_as_of(rows, t.company_dim).select("stock_fact_key", "Ticker", "AsOfKey", "CompanyName",
                                                             "Sector")


def scd2_integrity_check(spark, tables_dir) -> DataFrame:
    return history.history_integrity(_t(spark, tables_dir).company_dim)


# Checks ----------------------------------------------------------------------------------

def daily_return_check(spark, tables_dir) -> DataFrame:
    return checks.daily_return_check(_t(spark, tables_dir).daily_stock)


def financial_ratio_check(spark, tables_dir) -> DataFrame:
    return checks.financial_ratio_check(_t(spark, tables_dir).financial_facts)


def fact_orphans(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return checks.fact_orphans(t.daily_stock, t.financial_facts, t.valuation_facts, t.company_dim)


def dedupe_daily_stock_by_ticker(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return _as_snapshot(checks.dedupe_daily_stock_by_ticker(t.daily_stock, t.company_dim), "daily_stock")


def calendar_coverage(spark, tables_dir, start_year: int = 2020, end_year: int = 2026) -> DataFrame:
    """Write the calendar of these years and count the fact rows of each day."""
    t = _t(spark, tables_dir)
    calendar = _as_snapshot(warehouse.build_date_dimension(spark, start_year, end_year), "date_dim")
    return checks.calendar_coverage(calendar, t.daily_stock, t.financial_facts, t.valuation_facts)


# Price history -----------------------------------------------------------------------------

def company_risk_report(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.company_risk_report(t.daily_stock, t.company_dim)


def top_companies_changes(spark, tables_dir, n: int = 500) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.top_companies_changes(t.daily_stock, t.company_dim, n)


def top_companies_index(spark, tables_dir, n: int = 500, base: float = 1000.0) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.top_companies_index(t.daily_stock, t.company_dim, n, base)


def sector_peer_comparison(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sector_peer_comparison(t.financial_facts, t.valuation_facts, t.company_dim)


def derive_valuations(spark, tables_dir) -> DataFrame:
    """The valuation ratios that the warehouse job would append."""
    t = _t(spark, tables_dir)
    return trends.derive_valuations(t.daily_stock, t.financial_facts, t.valuation_facts, t.company_dim)


# Loads -----------------------------------------------------------------------------------

def clean_numeric_columns(spark, tables_dir) -> DataFrame:
    return loads.clean_numeric_columns(_t(spark, tables_dir).staged_quotes)


def derive_date_keys(spark, tables_dir) -> DataFrame:
    return loads.derive_date_keys(_t(spark, tables_dir).staged_quotes)


def load_daily_stock(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.load_fact(t.staged_quotes, t.company_dim, t.daily_stock, loads.QUOTES)


def daily_stock_rejects(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.rejects(t.staged_quotes, t.company_dim, loads.QUOTES)


def load_audit(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.load_audit(t.staged_quotes, t.company_dim, t.daily_stock, loads.QUOTES)


def load_financials(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.load_fact(t.staged_financials, t.company_dim, t.financial_facts, loads.STATEMENTS)


def financials_rejects(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.rejects(t.staged_financials, t.company_dim, loads.STATEMENTS)


def load_companies(spark, tables_dir, as_of: str = "2026-01-05") -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.load_companies(t.staged_companies, t.company_dim, as_of)


def company_load_rejects(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.company_load_rejects(t.staged_companies, t.company_dim)


def assign_surrogate_keys(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.assign_surrogate_keys(t.staged_companies, t.company_dim)


def load_valuation(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return loads.load_valuation(t.feed_payloads, t.company_dim, t.valuation_facts)


def scd2_update(spark, tables_dir, as_of: str = "2026-01-08") -> DataFrame:
    t = _t(spark, tables_dir)
    return _as_snapshot(history.apply_scd2_changes(t.company_dim, t.company_changes, as_of), "company_dim")


# Feed responses ----------------------------------------------------------------------------

def ingest_daily_quotes(spark, tables_dir, days: int | None = 1) -> DataFrame:
    return payloads.ingest_daily_quotes(_t(spark, tables_dir).feed_payloads, days)


def ingest_company_overviews(spark, tables_dir) -> DataFrame:
    return payloads.ingest_company_overviews(_t(spark, tables_dir).feed_payloads)


def ingest_income_statements(spark, tables_dir, quarters: int = 4) -> DataFrame:
    return payloads.ingest_income_statements(_t(spark, tables_dir).feed_payloads, quarters)


def ingest_balance_sheets(spark, tables_dir, quarters: int = 4) -> DataFrame:
    return payloads.ingest_balance_sheets(_t(spark, tables_dir).feed_payloads, quarters)


def merge_statements(spark, tables_dir, report: Observation | None = None) -> DataFrame:
    """The merged quarters; how many found their balance sheet is reported as the metrics ``merge_statements``."""
    merged = payloads.merge_statements(_t(spark, tables_dir).feed_payloads)
    return merged.observe("merge_statements" if report is None else report, F.count(F.lit(1)).alias("rows"),
                          F.count_if("Matched").alias("matched")).drop("Matched")


def first_n_per_ticker(spark, tables_dir, n: int | None = 1) -> DataFrame:
    return payloads.first_n_per_ticker(_t(spark, tables_dir).feed_payloads, n)


def rejected_payloads(spark, tables_dir) -> DataFrame:
    return payloads.rejected_payloads(_t(spark, tables_dir).feed_payloads)


# Universe and extract ---------------------------------------------------------------------

def scan_universe(spark, tables_dir) -> DataFrame:
    return universe.scan_universe(_t(spark, tables_dir).ticker_universe)


def rank_universe(spark, tables_dir) -> DataFrame:
    return _as_files(universe.rank_universe(universe.scan_universe(_t(spark, tables_dir).ticker_universe)), "ticker_ranking")


def select_universe(spark, tables_dir, n: int | None = None, ticker: str | None = None) -> DataFrame:
    return universe.select_universe(universe.scan_universe(_t(spark, tables_dir).ticker_universe), n, ticker)


def fetch_backlog(spark, tables_dir, wait: int = 12) -> DataFrame:
    t = _t(spark, tables_dir)
    return extract.fetch_backlog(universe.scan_universe(t.ticker_universe), t.feed_payloads, wait)


def export_stock_data(spark, tables_dir) -> DataFrame:
    return _as_files(exports.stock_rows(_t(spark, tables_dir).feed_payloads), "stock_data")


def export_companies(spark, tables_dir) -> DataFrame:
    return _as_files(exports.company_rows(_t(spark, tables_dir).feed_payloads), "companies")


def export_financials(spark, tables_dir) -> DataFrame:
    return _as_files(exports.financial_rows(_t(spark, tables_dir).feed_payloads), "financials")


def extract_staging(spark, tables_dir) -> DataFrame:
    """Write the staging files of a whole extract over every ticker and feed; the rows that each file holds."""
    t = _t(spark, tables_dir)
    staged = extract.run_extract(universe.scan_universe(t.ticker_universe), t.feed_payloads)
    rows = extract.write_extract(staged, checkpoint_subdir(spark, f"extract-{uuid.uuid4().hex}"))
    return spark.createDataFrame(list(rows.items()), "staging_file string, rows bigint")


# Warehouse jobs ----------------------------------------------------------------------------

def seed_dimensions(spark, tables_dir) -> DataFrame:
    """The example company rows that seeding would add to the given company dimension."""
    return warehouse.seed_companies(spark, _t(spark, tables_dir).company_dim)


# Streaming jobs ----------------------------------------------------------------------------

def _stream_source(tables_dir: str, name: str) -> str:
    # A stream source is a folder or a glob; this pattern matches exactly the table's file or folder.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def streaming_payload_ingest(spark, tables_dir) -> DataFrame:
    """Stream the landed responses through the daily parse until caught up; the quotes written."""
    run = checkpoint_subdir(spark, f"payload-stream-{uuid.uuid4().hex}")
    query = stream_payloads.start_payload_ingest(spark, _stream_source(tables_dir, "feed_payloads"),
                                                 f"{run}/quotes", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(payloads_schema()).parquet(f"{run}/quotes")


def payloads_schema():
    return T.StructType.fromDDL("Ticker string, Date string, OpenPrice double, HighPrice double, LowPrice double, "
                                "ClosePrice double, AdjustedClose double, Volume bigint, DailyReturn double")


def streaming_quote_load(spark, tables_dir) -> DataFrame:
    """Stream the staged price lines into the daily fact until caught up; the rows appended."""
    t = _t(spark, tables_dir)
    run = checkpoint_subdir(spark, f"quote-stream-{uuid.uuid4().hex}")
    query, load = stream_quotes.start_quote_load(spark, _stream_source(tables_dir, "staged_quotes"), t.company_dim,
                                                 t.daily_stock, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return load.appended_rows().select(*loads.QUOTES.column_order[1:])


def constraint_violations(spark, tables_dir) -> DataFrame:
    """Stored rows that break the declared keys, required columns, text limits and references."""
    t = _t(spark, tables_dir)
    return star_violations(t.company_dim, t.daily_stock, t.financial_facts, t.valuation_facts)
