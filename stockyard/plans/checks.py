"""Data-quality checks over the stored star: recomputed measures, orphans and duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.dedupe import first_per_key
from stockyard.operators.keys import ticker_of_key

# The stored statement ratios and how each is recomputed: (column, numerator, denominator).
RATIO_DEFINITIONS = (
    ("gross_margin", "gross_profit", "revenue"),
    ("operating_margin", "operating_income", "revenue"),
    ("net_margin", "net_income", "revenue"),
    ("roe", "net_income", "equity"),
    ("roa", "net_income", "total_assets"),
)


def ratio_half_up(num, den, precision: int, scale: int):
    """Exact decimal quotient when the denominator is positive, else 0, rounded half up."""
    q = F.when(den > 0, F.try_divide(num, den)).otherwise(F.lit(0))
    return F.round(q, scale).try_cast(f"decimal({precision},{scale})")


def daily_return_check(daily_stock: DataFrame) -> DataFrame:
    """Stored price rows whose intraday return differs from ``(close - open) / open`` (0 when open is 0)."""
    expected = ratio_half_up(F.col("close_price") - F.col("open_price"), F.col("open_price"), 8, 6)
    return (daily_stock.select("stock_fact_key", F.col("daily_return").alias("stored"), expected.alias("expected"))
            .filter(~F.col("stored").eqNullSafe(F.col("expected"))))


def financial_ratio_check(financial_facts: DataFrame) -> DataFrame:
    """One row per statement and ratio whose stored value differs from the recomputed one."""
    rows = financial_facts.withColumn("equity", F.col("total_assets") - F.col("total_liabilities"))
    checks = F.array(*[F.struct(F.lit(name).alias("ratio"), F.col(name).cast("decimal(8,4)").alias("stored"),
                                ratio_half_up(F.col(num), F.col(den), 8, 4).alias("expected"))
                       for name, num, den in RATIO_DEFINITIONS])
    return (rows.select("financial_key", F.inline(checks))
            .filter(~F.col("stored").eqNullSafe(F.col("expected"))))


def fact_orphans(daily_stock: DataFrame, financial_facts: DataFrame, valuation_facts: DataFrame,
                 company_dim: DataFrame) -> DataFrame:
    """Fact rows of any of the three facts whose company key has no dimension row."""
    keys = company_dim.select("company_key")
    facts = (("daily_stock", daily_stock, "stock_fact_key"), ("financial_facts", financial_facts, "financial_key"),
             ("valuation_facts", valuation_facts, "valuation_key"))
    parts = [df.select(F.lit(name).alias("fact_table"), F.col(key).cast("bigint").alias("fact_key"),
                       F.col("company_key").cast("bigint"), F.col("date_key").cast("int"))
             for name, df, key in facts]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.join(keys, "company_key", "left_anti").select("fact_table", "fact_key", "company_key", "date_key")


def dedupe_daily_stock_by_ticker(daily_stock: DataFrame, company_dim: DataFrame) -> DataFrame:
    """One price row per ticker and day: the smallest ``stock_fact_key`` wins.

    Reloads after a type 2 change could store a ticker's day under its old and new
    keys; resolving keys to tickers finds those pairs. Rows whose key is unknown are left out.
    """
    rows = (daily_stock.select("stock_fact_key", "date_key", "company_key", "close_price", "market_cap")
            .join(ticker_of_key(company_dim).withColumnRenamed("ticker", "Ticker"), "company_key"))
    kept = first_per_key(rows, ["Ticker", "date_key"], ["stock_fact_key"])
    return kept.select("Ticker", "date_key", "stock_fact_key", "company_key", "close_price", "market_cap")


def deduplicated_daily_stock(daily_stock: DataFrame, company_dim: DataFrame) -> DataFrame:
    """The whole daily fact without the repeated ticker-days; rows of unknown keys are kept as they are."""
    kept = dedupe_daily_stock_by_ticker(daily_stock, company_dim).select("stock_fact_key")
    known = daily_stock.join(company_dim.select("company_key"), "company_key", "left_semi")
    unknown = daily_stock.join(company_dim.select("company_key"), "company_key", "left_anti")
    return known.join(kept, "stock_fact_key", "left_semi").unionByName(unknown).select(*daily_stock.columns)


def calendar_coverage(calendar: DataFrame, daily_stock: DataFrame, financial_facts: DataFrame,
                      valuation_facts: DataFrame) -> DataFrame:
    """Rows of each fact per calendar day, and the fact dates that are no calendar day (``in_calendar`` false)."""
    facts = {"price_rows": daily_stock, "statement_rows": financial_facts, "valuation_rows": valuation_facts}
    used = [fact.groupBy("date_key").agg(F.count(F.lit(1)).alias(name)) for name, fact in facts.items()]
    rows = calendar.drop("is_holiday").withColumn("in_calendar", F.lit(True))
    for counts in used:
        rows = rows.join(counts, "date_key", "full")
    return rows.fillna(False, ["in_calendar"]).fillna(0, list(facts))
