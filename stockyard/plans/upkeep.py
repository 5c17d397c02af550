"""Nightly and corrective jobs over a stored star: indicators of new prices, restated quarters, mended company history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.history import history_integrity
from stockyard.operators.indicators import backfill_indicators
from stockyard.operators.keys import ticker_of_key
from stockyard.plans import loads
from stockyard.plans.checks import RATIO_DEFINITIONS, ratio_half_up
from stockyard.plans.warehouse import FACT_TABLES, Warehouse, new_rejects
from stockyard.session import write_once

INDICATORS = ("moving_avg_50", "moving_avg_200", "rsi")
# Rows before a new one that its indicators look at: the longest average covers 200.
_LOOK_BACK = 199
MONEY = ("revenue", "gross_profit", "operating_income", "net_income", "ebitda", "total_assets", "total_liabilities",
         "cash_and_equivalents", "total_debt")


# Prices and indicators --------------------------------------------------------------------

def updated_indicators(daily_stock: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The new price rows and the stored rows after them, with their indicators; ``IsNew`` tells them apart.

    Only companies with new rows are read, and of their rows before the first new one only as
    many as the longest average needs.
    """
    first = new_rows.groupBy("company_key").agg(F.min("date_key").alias("first_new"))
    stored = daily_stock.join(first, "company_key")
    newest = Window.partitionBy("company_key").orderBy(F.col("date_key").desc())
    before = stored.filter("date_key < first_new").withColumn("back", F.row_number().over(newest)) \
        .filter(F.col("back") <= _LOOK_BACK).drop("back")
    series = before.unionByName(stored.filter("date_key > first_new")).withColumn("IsNew", F.lit(False)).unionByName(
        new_rows.join(first, "company_key").withColumn("IsNew", F.lit(True)), allowMissingColumns=True)
    return backfill_indicators(series).filter("IsNew or date_key > first_new").drop("first_new")


def run_nightly_price_update(wh: Warehouse, staged_quotes: DataFrame) -> DataFrame:
    """Load staged prices and set the indicators of the new rows and of the stored rows that they affect.

    Returns the rows so set. On a usual night all new rows are the latest of their companies and are only
    appended; where late prices arrive, the fact gets a new version. A second run changes nothing.
    """
    dim, fact = wh.read("company_dim"), wh.read("daily_stock")
    classified = write_once(loads.classify_lines(staged_quotes, dim, loads.QUOTES))
    rejected = classified.filter("reason is not null").select(*loads.LINE_ORDER, "ticker", F.col("trade_date").alias("date_text"), "reason")
    wh.append("stock_rejects", write_once(new_rejects(wh, "stock_rejects", rejected)))
    top = wh.spark.createDataFrame([(wh.largest("daily_stock", "stock_fact_key") or 0,)], "stock_fact_key bigint")
    new_rows = write_once(loads.keyed_fact_rows(loads.new_fact_rows(classified, fact, dim, loads.QUOTES), top, loads.QUOTES))
    updated = write_once(updated_indicators(fact, new_rows))
    late = updated.filter("not IsNew").select("stock_fact_key", F.struct(*INDICATORS).alias("new"))
    if late.isEmpty():
        wh.append("daily_stock", updated)
    else:
        kept = fact.join(late, "stock_fact_key", "left").withColumns(
            {c: F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col("new")[c]) for c in INDICATORS})
        wh.replace("daily_stock", kept.select(*fact.columns).unionByName(updated.filter("IsNew").select(*fact.columns)))
    return updated.select("date_key", "company_key", "IsNew", "close_price", *INDICATORS)


# Statements -------------------------------------------------------------------------------

def restated_financials(staged: DataFrame, company_dim: DataFrame, financial_facts: DataFrame) -> DataFrame:
    """Stored quarters that newer staging lines correct, with their new figures and ratios.

    The last valid line of a ticker and quarter counts, for every stored row of that quarter under any version
    of the ticker. A figure of 0 stands for missing and never replaces anything.
    """
    valid = loads.classify_lines(staged, company_dim, loads.STATEMENTS).filter("reason is null")
    last = valid.groupBy("ticker", "date_key").agg(F.max(F.struct(*loads.LINE_ORDER, *MONEY)).alias("line"))
    rows = financial_facts.join(ticker_of_key(company_dim), "company_key").join(last, ["ticker", "date_key"])
    changes = [(F.col(f"line.{c}") != 0) & ~F.col(f"line.{c}").eqNullSafe(F.col(c)) for c in MONEY]
    changed = rows.filter(reduce(Column.__or__, changes)).withColumns(
        {c: F.when(F.col(f"line.{c}") != 0, F.col(f"line.{c}")).otherwise(F.col(c)) for c in MONEY})
    figures = changed.withColumn("equity", F.col("total_assets") - F.col("total_liabilities"))
    return figures.select("financial_key", "date_key", F.col("company_key").cast("bigint"), *MONEY, *[
        ratio_half_up(F.col(over), F.col(under), 8, 4).alias(name) for name, over, under in RATIO_DEFINITIONS])


def run_restatement(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Write the statement fact with its restated rows and switch to it; returns those rows. A second run changes nothing."""
    fact = wh.read(FACT_TABLES[loads.STATEMENTS])
    restated = write_once(restated_financials(staged, wh.read("company_dim"), fact))
    if not restated.isEmpty():
        values = [c for c in restated.columns if c not in ("financial_key", "date_key", "company_key")]
        new = restated.select("financial_key", F.struct(*values).alias("new"))
        wh.replace("financial_facts", fact.join(new, "financial_key", "left").withColumns(
            {c: F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col("new")[c]) for c in values}))
    return restated


# Company history --------------------------------------------------------------------------

def repaired_history(company_dim: DataFrame) -> DataFrame:
    """The company dimension with exactly one current version per ticker and no overlaps.

    Only broken histories change: their versions follow each other in the order of effective date
    and key, each ends when the next begins, and the last is current.
    """
    broken = history_integrity(company_dim).select("ticker", F.lit(True).alias("broken"))
    # A ticker has few versions: one for each day on which it changed, at most.
    following = F.lead("effective_date").over(Window.partitionBy("ticker").orderBy("effective_date", "company_key"))
    rows = company_dim.join(broken, "ticker", "left")
    mended = rows.filter("broken").withColumn("expiry_date", following).withColumn("is_current", F.col("expiry_date").isNull())
    return rows.filter("broken is null").unionByName(mended).select(*company_dim.columns)


def run_history_repair(wh: Warehouse) -> DataFrame:
    """Switch the company dimension to its repaired version and return it; a second run changes nothing."""
    wh.replace("company_dim", repaired_history(wh.read("company_dim")))
    return wh.read("company_dim")
