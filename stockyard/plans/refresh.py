"""Bring a stored star up to date: company versions from a staging file, everything from feed responses."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import strict_int
from stockyard.operators.dedupe import first_per_key
from stockyard.operators.history import DIM_COLUMNS
from stockyard.operators.numbering import keys_above_max
from stockyard.plans import loads
from stockyard.plans.warehouse import (KEYS, Warehouse, new_rejects, run_company_load, run_fact_load, run_valuation_load,
                                       used_company_keys)
from stockyard.session import write_once
from stockyard.sources import exports

REFRESHED_TEXTS = ("company_name", "sector", "industry", "ceo", "market_cap_tier")
COMPANY_FIELDS = ("ticker", "company_name", "sector", "industry", "ceo", "founded", "headquarters", "employees",
                  "market_cap_tier")
QUOTE_FIELDS = ("ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume", "market_cap",
                "daily_return")
STATEMENT_FIELDS = ("ticker", "quarter_end", "revenue", "gross_profit", "operating_income", "net_income", "eps", "ebitda",
                    "total_assets", "total_liabilities", "cash_and_equivalents", "total_debt", "free_cash_flow",
                    "rnd_expense", "gross_margin", "operating_margin", "net_margin", "roe", "roa")


# Company versions ------------------------------------------------------------------------

def _known(field: str) -> Column:
    """Whether a staged field says something: placeholders never replace a stored value."""
    if field == "employees":
        return F.coalesce(strict_int(field) > 0, F.lit(False))
    says = F.col(field).isNotNull() & ~F.col(field).isin("", "Unknown")
    return says & (F.col(field) != F.col("ticker")) if field == "company_name" else says


def refreshed_companies(staged_companies: DataFrame, dim: DataFrame, as_of, used_keys: DataFrame | None = None) -> DataFrame:
    """The whole new company dimension: unknown tickers inserted, changed ones given a new version.

    Only a ticker's first line counts. Founding year and headquarters of a stored company stay:
    extracts hold placeholders there. A second run with the same lines changes nothing.
    """
    as_of = F.lit(as_of).cast("date")
    first = first_per_key(staged_companies, ["ticker"], loads.LINE_ORDER).filter(loads.company_reason().isNull())
    current = dim.filter("is_current").groupBy("ticker").agg(F.max(F.struct(*DIM_COLUMNS)).alias("cur"))
    is_new = F.col("cur").isNull()
    staged = {**{c: F.col(c) for c in REFRESHED_TEXTS}, "employees": strict_int("employees")}
    differs = F.lit(False)
    for name, value in staged.items():
        differs = differs | (_known(name) & ~value.eqNullSafe(F.col(f"cur.{name}")))
    lines = first.join(current, "ticker", "left").filter(is_new | differs)
    keyed = keys_above_max(lines, [F.col(c).asc() for c in loads.LINE_ORDER], dim if used_keys is None else used_keys,
                           "company_key")
    values = {name: F.when(is_new | _known(name), value).otherwise(F.col(f"cur.{name}")) for name, value in staged.items()}
    values |= {
        "company_key": F.col("company_key"), "ticker": F.col("ticker"),
        "employees": F.coalesce(values["employees"], F.when(is_new, 0)),
        "founded": F.when(is_new, strict_int("founded")).otherwise(F.col("cur.founded")),
        "headquarters": F.when(is_new, F.col("headquarters")).otherwise(F.col("cur.headquarters")),
        "description": F.col("cur.description"), "effective_date": as_of, "expiry_date": F.lit(None).cast("date"),
        "is_current": F.lit(True)}
    added = keyed.select(*[values[c].alias(c) for c in DIM_COLUMNS])
    replaced = keyed.filter(~is_new).select("ticker", F.lit(True).alias("replaced"))
    expires = F.col("replaced").isNotNull() & F.col("is_current")
    kept = dim.join(replaced, "ticker", "left").withColumns({
        "expiry_date": F.when(expires, as_of).otherwise(F.col("expiry_date")),
        "is_current": F.col("is_current") & ~expires})
    return kept.select(*DIM_COLUMNS).unionByName(added)


def run_company_refresh(wh: Warehouse, staged_companies: DataFrame, as_of=None) -> DataFrame:
    """Write rejected lines, then switch the dimension to its refreshed version; returns that version."""
    as_of = as_of or datetime.date.today().isoformat()
    first = first_per_key(staged_companies, ["ticker"], loads.LINE_ORDER).withColumn("reason", loads.company_reason())
    rejected = first.filter("reason is not null").select(
        *loads.LINE_ORDER, "ticker", F.lit(None).cast("string").alias("date_text"), "reason")
    wh.append("company_rejects", write_once(new_rejects(wh, "company_rejects", rejected)))
    wh.replace("company_dim", refreshed_companies(staged_companies, wh.read("company_dim"), as_of, used_company_keys(wh)))
    return wh.read("company_dim")


# Feed responses --------------------------------------------------------------------------

def _as_lines(rows: DataFrame, position: str | None, fields: tuple) -> DataFrame:
    """Export rows as staged text lines; the response they came from stands for the file."""
    line = F.col(position) + 1 if position else F.lit(1)
    values = [c for c in rows.columns if c not in ("response", position)]
    return rows.select(F.col("response").alias("source_file"), line.cast("bigint").alias("line_no"),
                       *[F.col(c).cast("string").alias(f) for c, f in zip(values, fields, strict=True)])


def feed_lines(feed_payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Company, price and statement lines of landed responses, ordered by fetch time, then place in the body.

    A response is named by its fetch time and a hash, so a repeated one gives the same lines again.
    """
    name = F.concat_ws(" ", F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "ticker", F.sha2("body", 256))
    landed = feed_payloads.withColumn("response", name).dropDuplicates(["endpoint", "response"])
    return (_as_lines(exports.company_rows(landed, keep=("response",)), None, COMPANY_FIELDS),
            _as_lines(exports.stock_rows(landed, days=None, keep=("response", "line_pos")), "line_pos", QUOTE_FIELDS),
            _as_lines(exports.financial_rows(landed, keep=("response", "report_pos")), "report_pos", STATEMENT_FIELDS))


def run_feed_refresh(wh: Warehouse, feed_payloads: DataFrame, as_of=None) -> DataFrame:
    """Load landed responses into the star; one row per ticker for which a table gained rows.

    Companies come first, so that the prices, statements and valuations of new ones find their
    keys. A rerun adds no rows, rejects included, and returns none.
    """
    keys = {"company_dim": "company_key", **KEYS}
    before = {table: wh.read(table).agg(F.max(key)).first()[0] or 0 for table, key in keys.items()}
    companies, quotes, statements = feed_lines(feed_payloads)
    run_company_load(wh, companies, as_of)
    run_fact_load(wh, quotes, loads.QUOTES)
    run_fact_load(wh, statements, loads.STATEMENTS)
    run_valuation_load(wh, feed_payloads)

    def gained(table: str, *measures: Column) -> DataFrame:
        return wh.read(table).filter(F.col(keys[table]) > before[table]).groupBy("company_key").agg(*measures)

    rows = F.count(F.lit(1))
    parts = [gained("company_dim", F.lit(True).alias("NewCompany")),
             gained("daily_stock", rows.alias("PriceRows"), F.max(F.struct("date_key", "close_price")).alias("last")),
             gained("financial_facts", rows.alias("StatementRows"), F.sum("revenue").alias("Revenue")),
             gained("valuation_facts", rows.alias("ValuationRows"))]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    named = union.join(wh.read("company_dim").select("company_key", F.col("ticker").alias("Ticker")), "company_key")
    return named.groupBy("Ticker").agg(
        F.coalesce(F.bool_or("NewCompany"), F.lit(False)).alias("NewCompany"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("PriceRows", "StatementRows", "ValuationRows")],
        F.max("last").getField("close_price").alias("LastClose"), F.sum("Revenue").cast("decimal(28,2)").alias("Revenue"))
