"""Reading the warehouse and staging tables of one folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are lazy;
Catalyst prunes the columns a query does not use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_TABLES = ("ticker_universe", "feed_payloads", "staged_quotes", "staged_companies",
                  "staged_financials", "company_changes", "staging_files")
WAREHOUSE_TABLES = ("company_dim", "daily_stock", "financial_facts", "valuation_facts")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def maximum(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The largest value of a number column as one row; the scan reads the statistics in the Parquet footers only."""
    footers = spark.newSession()  # its settings leave the caller's session alone
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return footers.read.parquet(path).agg(F.max(column).alias(column))


def largest_value(spark: SparkSession, path: str, column: str) -> int | None:
    return maximum(spark, path, column).first()[0]


class TableSet:
    """Lazy access to the tables of one folder, by attribute: ``TableSet(spark, d).daily_stock``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAGING_TABLES or name in WAREHOUSE_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
