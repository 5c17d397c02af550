"""Company key resolution against the type 2 company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_companies(dim: DataFrame) -> DataFrame:
    """Rows of the company dimension that are current (``is_current`` true)."""
    return dim.filter(F.col("is_current"))


def current_key_per_ticker(dim: DataFrame) -> DataFrame:
    """``(ticker, company_key)``: the largest current key of every ticker with a current row.

    A ticker left with two current rows by same-day changes resolves to the newer key.
    """
    return current_companies(dim).groupBy("ticker").agg(F.max("company_key").alias("company_key"))


def ticker_of_key(dim: DataFrame) -> DataFrame:
    """``(company_key, ticker)`` for every version of every company."""
    return dim.select("company_key", "ticker")


def stored_ticker_keys(fact: DataFrame, dim: DataFrame, key: str = "date_key") -> DataFrame:
    """``(ticker, key)`` already stored in a fact, under any version of the ticker.

    Resolving stored company keys back to tickers makes a reload after a type 2 change
    recognise rows stored under the old key.
    """
    return (fact.select("company_key", key).join(ticker_of_key(dim), "company_key")
            .select("ticker", key))
