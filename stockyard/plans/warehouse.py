"""The warehouse: versioned Parquet table folders, schema creation, seeds, calendar, loads and purge.

Each table is a folder ``<root>/<table>/`` of numbered versions ``v000001``, ``v000002``…;
readers use the newest version that Spark's commit protocol finished (its
``_SUCCESS`` marker). Appends add files to the current version; a rewrite (a type 2
change, a purge, a backfill) writes the next version and switches by committing it,
so a table is never overwritten while a plan is reading it and a failed rewrite
leaves the previous version in place. Old versions are kept.

Every step reads its inputs back from storage, which also cuts lineage between steps.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.dates import FIRST_YEAR, LAST_YEAR, key_of_date
from stockyard.operators.history import apply_scd2_changes
from stockyard.operators.indicators import backfill_indicators
from stockyard.operators.numbering import keys_above_max
from stockyard.plans import checks, loads, reports, trends
from stockyard.session import ensure_checkpoint_dir, write_once
from stockyard.tables import largest_value

# Fixed dimension rows the warehouse starts with: sectors (name, description).
SEED_SECTORS = (
    ("Technology", "Hardware, software, semiconductors, cloud computing"),
    ("Consumer Discretionary", "Retail, automotive, e-commerce"),
    ("Communication Services", "Internet services, media, telecom"),
    ("Financials", "Insurance, banking, investments"),
)
# Exchanges (code, name, country, time zone).
SEED_EXCHANGES = (
    ("NASDAQ", "NASDAQ Stock Market", "USA", "America/New_York"),
    ("NYSE", "New York Stock Exchange", "USA", "America/New_York"),
)
# Example companies (ticker, name, sector, industry, CEO, founded, headquarters, employees, tier), effective 2025-01-01.
SEED_COMPANIES = (
    ("NVDA", "NVIDIA Corporation", "Technology", "Semiconductors", "Jensen Huang", 1993, "Santa Clara, CA", 29600,
     "Mega Cap"),
    ("AAPL", "Apple Inc.", "Technology", "Consumer Electronics", "Tim Cook", 1976, "Cupertino, CA", 164000,
     "Mega Cap"),
    ("GOOGL", "Alphabet Inc.", "Communication Services", "Internet Services", "Sundar Pichai", 1998,
     "Mountain View, CA", 182502, "Mega Cap"),
    ("MSFT", "Microsoft Corporation", "Technology", "Software/Cloud", "Satya Nadella", 1975, "Redmond, WA", 228000,
     "Mega Cap"),
    ("AMZN", "Amazon.com Inc.", "Consumer Discretionary", "E-commerce/Cloud", "Andy Jassy", 1994, "Seattle, WA",
     1540000, "Mega Cap"),
    ("META", "Meta Platforms Inc.", "Communication Services", "Social Media", "Mark Zuckerberg", 2004,
     "Menlo Park, CA", 72404, "Mega Cap"),
    ("TSLA", "Tesla Inc.", "Consumer Discretionary", "Electric Vehicles", "Elon Musk", 2003, "Austin, TX", 140473,
     "Mega Cap"),
    ("BRK.B", "Berkshire Hathaway", "Financials", "Conglomerate", "Warren Buffett", 1839, "Omaha, NE", 396500,
     "Mega Cap"),
    ("AVGO", "Broadcom Inc.", "Technology", "Semiconductors", "Hock Tan", 1961, "Palo Alto, CA", 37000, "Mega Cap"),
    ("WMT", "Walmart Inc.", "Consumer Discretionary", "Retail", "Doug McMillon", 1962, "Bentonville, AR", 2100000,
     "Mega Cap"),
)
SEED_EFFECTIVE = "2025-01-01"

FACTS = ("daily_stock", "financial_facts", "valuation_facts")
FACT_TABLES = {loads.QUOTES: "daily_stock", loads.STATEMENTS: "financial_facts"}
KEYS = {"daily_stock": "stock_fact_key", "financial_facts": "financial_key", "valuation_facts": "valuation_key"}

# Tables emptied by a purge, facts first; exchange and metric type dimensions are left alone.
PURGED = ("daily_stock", "financial_facts", "valuation_facts", "company_dim", "sector_dim", "date_dim")


class Warehouse:
    """A folder of versioned Parquet tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str, partition_daily: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_daily = partition_daily
        # Loads checkpoint their classified batches to the shared checkpoint folder.
        ensure_checkpoint_dir(spark)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # Storage ---------------------------------------------------------------------------
    def _versions(self, table: str) -> list[str]:
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]
        done = [n for n in names if n.startswith("v")
                and self._fs.exists(self._Path(f"{self.root}/{table}/{n}/_SUCCESS"))]
        return sorted(done)

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def location(self, table: str) -> str:
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"table {table} does not exist under {self.root}")
        return f"{self.root}/{table}/{versions[-1]}"

    def _next_location(self, table: str) -> str:
        versions = self._versions(table)
        n = int(versions[-1][1:]) + 1 if versions else 1
        return f"{self.root}/{table}/v{n:06d}"

    def _ddl(self, table: str) -> str:
        return {**schemas.STAR, **schemas.SERVICE}[table]

    def read(self, table: str) -> DataFrame:
        ddl = self._ddl(table)
        df = self.spark.read.schema(schemas.struct(ddl)).parquet(self.location(table))
        return df.select(*schemas.columns(ddl))

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        ddl = schemas.struct(self._ddl(table))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in ddl.fields])

    def _writer(self, table: str, df: DataFrame):
        rows = self._conform(table, df)
        if table in FACTS:
            # Sorted within each task, so Parquet row-group min/max statistics skip row
            # groups for a day or company filter (and partitioned writes keep one open file).
            by_day = table == "daily_stock" and self.partition_daily
            if by_day:  # else every task would write a small file for every day
                rows = rows.hint("rebalance", F.col("date_key"))
            rows = rows.sortWithinPartitions("date_key", "company_key")
            return rows.write.partitionBy("date_key") if by_day else rows.write
        return rows.write

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the current version. Two jobs must not append to one table at once."""
        self._writer(table, df).mode("append").parquet(self.location(table))

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next version; readers switch when the write commits."""
        target = self._next_location(table)
        self._writer(table, df).mode("errorifexists").parquet(target)
        return target

    def largest(self, table: str, column: str) -> int | None:
        """The largest value stored in a column, from the statistics in the Parquet footers."""
        return largest_value(self.spark, self.location(table), column)

    def create(self, table: str) -> bool:
        """Create an empty table with its schema when absent; True when it was created."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schemas.struct(self._ddl(table)))
        self.replace(table, empty)
        return True


# Schema, seeds, calendar, purge -------------------------------------------------------------

def create_star_schema(wh: Warehouse) -> list[str]:
    """Create every star and service table that is absent; returns the created ones.

    The empty tables are independent, so their (small) write jobs are submitted together.
    """
    tables = list(schemas.PUBLISH_ORDER) + list(schemas.SERVICE)
    with ThreadPoolExecutor(max_workers=8) as pool:
        created = list(pool.map(wh.create, tables))
    return [t for t, c in zip(tables, created) if c]


def build_date_dimension(spark: SparkSession, start_year: int = 1995, end_year: int = 2026) -> DataFrame:
    """One row per day of the year range.

    Weeks are 7-day blocks from 1 January (``(day of year - 1) div 7 + 1``, not ISO
    weeks). The fiscal year starts in October (October onward is year + 1) and the
    fiscal quarter counts from October.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                                                      F.make_date(F.lit(end_year), F.lit(12), F.lit(31)))).alias("d"))
    m = F.month("d")
    fiscal_q = F.quarter(F.add_months("d", 3))
    dow = F.dayofweek("d")
    return days.select(
        key_of_date("d").alias("date_key"), F.col("d").alias("full_date"), F.year("d").alias("year"),
        F.quarter("d").alias("quarter"), m.alias("month"), F.date_format("d", "MMMM").alias("month_name"),
        (((F.dayofyear("d") - 1) / 7).cast("int") + 1).alias("week"), F.date_format("d", "EEEE").alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"), F.lit(None).cast("boolean").alias("is_holiday"),
        F.when(m >= 10, F.year("d") + 1).otherwise(F.year("d")).alias("fiscal_year"),
        fiscal_q.cast("int").alias("fiscal_quarter"))


def load_date_dimension(wh: Warehouse, start_year: int = 1995, end_year: int = 2026) -> int:
    """Insert the calendar days whose key is not stored yet; returns how many were added."""
    new = build_date_dimension(wh.spark, start_year, end_year).join(
        wh.read("date_dim").select("date_key"), "date_key", "left_anti")
    rows = new.count()
    if rows:
        wh.append("date_dim", new)
    return rows


def seed_companies(spark: SparkSession, company_dim: DataFrame) -> DataFrame:
    """The example companies whose ticker has no current row yet, with keys above the stored maximum."""
    seeds = spark.createDataFrame(
        [s for s in SEED_COMPANIES],
        "ticker string, company_name string, sector string, industry string, ceo string, founded int, "
        "headquarters string, employees int, market_cap_tier string")
    current = company_dim.filter(F.col("is_current")).select("ticker")
    fresh = seeds.join(current, "ticker", "left_anti")
    keyed = keys_above_max(fresh, [F.col("ticker").asc()], company_dim, "company_key", bounded=True)
    return keyed.select("company_key", "ticker", "company_name", "sector", "industry", "ceo", "founded",
                        "headquarters", "employees", "market_cap_tier", F.lit(None).cast("string").alias("description"),
                        F.lit(SEED_EFFECTIVE).cast("date").alias("effective_date"),
                        F.lit(None).cast("date").alias("expiry_date"), F.lit(True).alias("is_current"))


def _seed_by_name(spark, existing: DataFrame, rows, ddl: str, name_col: str, key_col: str) -> DataFrame:
    seeds = spark.createDataFrame(list(rows), ddl)
    fresh = seeds.join(existing.select(name_col), name_col, "left_anti")
    return keys_above_max(fresh, [F.col(name_col).asc()], existing, key_col, bounded=True)


def seed_dimensions(wh: Warehouse) -> dict[str, int]:
    """Insert the fixed sectors, exchanges and example companies that are absent; a rerun adds nothing."""
    spark = wh.spark
    sectors = _seed_by_name(spark, wh.read("sector_dim"), SEED_SECTORS, "sector_name string, sector_description string",
                            "sector_name", "sector_key")
    exchanges = _seed_by_name(spark, wh.read("exchange_dim"), SEED_EXCHANGES,
                              "exchange_code string, exchange_name string, country string, timezone string",
                              "exchange_code", "exchange_key")
    companies = seed_companies(spark, wh.read("company_dim"))
    added = {}
    for table, df in (("sector_dim", sectors), ("exchange_dim", exchanges), ("company_dim", companies)):
        n = df.count()
        if n:
            wh.append(table, df)
        added[table] = n
    return added


def purge_warehouse(wh: Warehouse) -> list[str]:
    """Empty the facts, then the company, sector and date dimensions, as new empty versions.

    Schemas stay; the exchange and metric type dimensions are untouched; earlier
    versions remain on storage.
    """
    emptied = []
    for table in PURGED:
        if wh.exists(table):
            wh.replace(table, wh.spark.createDataFrame([], schemas.struct(schemas.STAR[table])))
            emptied.append(table)
    return emptied


# Loads with their side effects ------------------------------------------------------------

def _log(wh: Warehouse, load_id: str, target: str, counts: DataFrame) -> DataFrame:
    rows = counts.select(F.lit(load_id).alias("load_id"), F.lit(target).alias("target"), "status", "rows")
    wh.append("load_log", rows)
    return wh.read("load_log").filter((F.col("load_id") == load_id) & (F.col("target") == target))


def new_rejects(wh: Warehouse, table: str, rejected: DataFrame) -> DataFrame:
    """Rejected lines that no earlier run has stored."""
    return rejected.join(wh.read(table).select(*loads.LINE_ORDER), loads.LINE_ORDER, "left_anti")


def used_company_keys(wh: Warehouse) -> DataFrame:
    """The largest company key of the dimension and of each fact.

    Facts can hold keys that the dimension has lost. A new company must not be given one of
    them, or it would inherit those rows.
    """
    return wh.spark.createDataFrame([(wh.largest(t, "company_key"),) for t in ("company_dim", *FACTS)], "company_key bigint")


def append_companies(wh: Warehouse, staged_companies: DataFrame, as_of) -> DataFrame:
    """Append the new companies; returns the first line of each new ticker with the ``reason`` that kept it out, if any."""
    dim = wh.read("company_dim")
    considered = write_once(loads.new_company_lines(staged_companies, dim).withColumn("reason", loads.company_reason()))
    wh.append("company_dim", write_once(loads.load_companies(staged_companies, dim, as_of, used_company_keys(wh))))
    return considered


def run_company_load(wh: Warehouse, staged_companies: DataFrame, as_of=None) -> dict[str, int]:
    """Append new companies and write rejected lines; a rerun adds no rows."""
    considered = append_companies(wh, staged_companies, as_of or datetime.date.today().isoformat())
    rejected = considered.filter("reason is not null").select(
        "source_file", "line_no", "ticker", F.lit(None).cast("string").alias("date_text"), "reason")
    wh.append("company_rejects", write_once(new_rejects(wh, "company_rejects", rejected)))
    return {"loaded": considered.filter("reason is null").count()}


def append_facts(wh: Warehouse, staged: DataFrame, layout: loads.FactLayout,
                 years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)) -> tuple[DataFrame, DataFrame]:
    """Append the new rows of a staged batch to its fact; returns all its lines, classified, and the appended ones.

    The batch is classified once and its winners fixed once, so that counts, rejects and the append
    see the same rows. Only the stored rows of the batch's own days are read to find what is already
    loaded: the day list is bounded by the calendar, and as a literal filter it prunes
    ``date_key`` partitions (or Parquet row groups) instead of scanning the whole fact.
    """
    table, dim = FACT_TABLES[layout], wh.read("company_dim")
    fact = wh.read(table)
    classified = write_once(loads.classify_lines(staged, dim, layout, years))
    days = [r[0] for r in classified.filter(F.col("reason").isNull()).select("date_key").distinct().collect()]
    batch_days = fact.filter(F.col("date_key").isin(days)) if days else fact.limit(0)
    winners = write_once(loads.new_fact_rows(classified, batch_days, dim, layout))
    if not winners.isEmpty():
        top = wh.spark.createDataFrame([(wh.largest(table, layout.fact_key) or 0,)], f"{layout.fact_key} bigint")
        wh.append(table, loads.keyed_fact_rows(winners, top, layout))
    return classified, winners


def run_fact_load(wh: Warehouse, staged: DataFrame, layout: loads.FactLayout, load_id: str | None = None,
                  years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)) -> DataFrame:
    """Append a staged price or statement batch to its fact, write its rejects and counts.

    Returns the outcome counts of this batch (loaded, each reject reason, duplicate). A
    rerun, or a restart after a failed job, finds every line stored and adds nothing.
    """
    reject_table = "stock_rejects" if layout is loads.QUOTES else "financial_rejects"
    classified, winners = append_facts(wh, staged, layout, years)
    counts_rows = loads.audit_counts(classified, winners).collect()
    rejected = (classified.filter(F.col("reason").isNotNull())
                .select(*loads.LINE_ORDER, "ticker", F.col(layout.date_field).alias("date_text"), "reason"))
    wh.append(reject_table, write_once(new_rejects(wh, reject_table, rejected)))
    return _log(wh, load_id or str(uuid.uuid4()), FACT_TABLES[layout],
                wh.spark.createDataFrame(counts_rows, "status string, rows bigint"))


def run_valuation_load(wh: Warehouse, feed_payloads: DataFrame) -> int:
    """Append the valuations of landed overview responses; returns how many. A rerun adds nothing."""
    rows = write_once(loads.load_valuation(feed_payloads, wh.read("company_dim"), wh.read("valuation_facts")))
    added = rows.count()
    if added:
        wh.append("valuation_facts", rows)
    return added


def run_derived_valuations(wh: Warehouse) -> int:
    """Append valuations computed from prices and statements; returns how many. A rerun adds nothing."""
    stored = wh.read("valuation_facts")
    rows = trends.derive_valuations(wh.read("daily_stock"), wh.read("financial_facts"), stored, wh.read("company_dim"))
    keyed = write_once(keys_above_max(rows, [F.col("date_key").asc(), F.col("company_key").asc()], stored, "valuation_key"))
    added = keyed.count()
    if added:
        empty = stored.limit(0)
        wh.append("valuation_facts", empty.unionByName(keyed, allowMissingColumns=True).select(*stored.columns))
    return added


def run_scd2_update(wh: Warehouse, changes: DataFrame, as_of=None) -> str:
    """Apply change requests as type 2 history and switch the dimension to the new version."""
    as_of = as_of or datetime.date.today().isoformat()
    largest = max(wh.largest(t, "company_key") or 0 for t in ("company_dim", *FACTS))
    return wh.replace("company_dim", apply_scd2_changes(wh.read("company_dim"), changes, as_of, largest))


def run_backfill_indicators(wh: Warehouse) -> str:
    """Rewrite the daily fact with moving averages and RSI over full history, as a new version."""
    return wh.replace("daily_stock", backfill_indicators(wh.read("daily_stock")))


def run_dedupe_daily_stock(wh: Warehouse) -> str:
    """Rewrite the daily fact without ticker-days stored under two company keys."""
    return wh.replace("daily_stock", checks.deduplicated_daily_stock(wh.read("daily_stock"), wh.read("company_dim")))


def run_etl(wh: Warehouse, staged_companies: DataFrame, staged_quotes: DataFrame, staged_financials: DataFrame,
            as_of=None, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR,
            feed_payloads: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole warehouse job: schema, calendar, companies, prices, statements, then the console reports.

    Steps run in that order because each resolves keys against what the previous one
    stored. Landed feed responses, when given, also fill the valuation fact. Fact rows are
    accepted for the years of the calendar. A rerun adds no rows anywhere.
    """
    create_star_schema(wh)
    load_date_dimension(wh, start_year, end_year)
    run_company_load(wh, staged_companies, as_of)
    quote_counts = run_fact_load(wh, staged_quotes, loads.QUOTES, years=(start_year, end_year))
    statement_counts = run_fact_load(wh, staged_financials, loads.STATEMENTS, years=(start_year, end_year))
    if feed_payloads is not None:
        run_valuation_load(wh, feed_payloads)
    out = reports.console_reports(wh.read("daily_stock"), wh.read("financial_facts"), wh.read("company_dim"),
                                  latest_day=wh.largest("daily_stock", "date_key"),
                                  latest_quarter=wh.largest("financial_facts", "date_key"))
    out["quote_load"] = quote_counts
    out["statement_load"] = statement_counts
    return out
