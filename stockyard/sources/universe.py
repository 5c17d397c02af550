"""The ticker universe: a wide listing bound by column name, ranked by market cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.numbering import positions


def _normal(name: str) -> str:
    return name.lower().replace(" ", "").replace("_", "")


def scan_universe(listing: DataFrame) -> DataFrame:
    """``Symbol, MarketCap`` from a listing with any columns, found by name.

    ``Symbol`` is required; ``Market Cap`` (also ``market_cap``) is optional and a
    missing or null cap is 0. Rows without a symbol are dropped; repeats stay.
    """
    names = {_normal(c): c for c in listing.columns}
    if "symbol" not in names:
        raise ValueError("the universe listing has no Symbol column")
    symbol = F.col(f"`{names['symbol']}`").cast("string")
    cap = F.col(f"`{names['marketcap']}`").try_cast("double") if "marketcap" in names else F.lit(None)
    return (listing.select(symbol.alias("Symbol"), F.coalesce(cap, F.lit(0.0)).alias("MarketCap"))
            .filter(F.col("Symbol").isNotNull() & (F.col("Symbol") != "")))


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """A universe listing CSV file (header row, any column order), every column as text."""
    return scan_universe(spark.read.option("header", True).option("escape", '"').csv(path))


def rank_universe(universe: DataFrame) -> DataFrame:
    """``Rank, Symbol, MarketCap``: 1…n by cap descending, then symbol; no ties.

    The cap is rounded to a whole number (half away from zero). Numbering is the
    global :func:`positions`, which range-partitions the universe instead of sorting it
    in one task; a scan-order id breaks ties between identical rows.
    """
    scanned = universe.withColumn("__scan", F.monotonically_increasing_id())
    order = [F.col("MarketCap").desc(), F.col("Symbol").asc(), F.col("__scan").asc()]
    ranked = positions(scanned, order, out="Rank")
    return ranked.select(F.col("Rank").cast("int"), "Symbol", F.round("MarketCap", 0).try_cast("bigint").alias("MarketCap"))


def select_universe(universe: DataFrame, n: int | None = None, ticker: str | None = None) -> DataFrame:
    """The tickers to extract: one given ticker at rank 1, or the top ``n`` ranks (all when n is absent or ≤ 0)."""
    spark = universe.sparkSession
    if ticker is not None:
        return spark.createDataFrame([(1, ticker)], "Rank int, Symbol string")
    if n is None or n <= 0:
        return rank_universe(universe).select("Rank", "Symbol")
    return rank_universe(universe).filter(F.col("Rank") <= n).select("Rank", "Symbol")
