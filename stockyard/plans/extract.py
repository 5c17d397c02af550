"""The extract job: a ticker universe and landed feed responses become the four staging file sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockyard.operators.numbering import positions
from stockyard.sources import exports, staging
from stockyard.sources import payloads as P
from stockyard.sources.universe import rank_universe, select_universe

FEEDS = ("prices", "overviews", "income", "balance")
# The feeds in the order in which they are fetched.
ENDPOINTS = (P.OVERVIEW, P.DAILY, P.INCOME, P.BALANCE)
# Name under which the extract reports the income quarters that found their balance sheet.
MATCHED = "matched_statements"


def run_extract(universe: DataFrame, feed_payloads: DataFrame, feeds=FEEDS, n: int | None = None,
                ticker: str | None = None, days: int | None = 1) -> dict[str, DataFrame]:
    """Staging DataFrames for the selected tickers and feeds, keyed by file name.

    Responses are semi-joined to the selected tickers first, so unselected tickers are
    never parsed. Prices need overviews (for the market cap); statements are written
    only when both the income and balance feeds are chosen; balance alone writes
    nothing. The ranking file always covers the whole universe.
    """
    feeds = set(feeds)
    chosen = select_universe(universe, n, ticker).select(F.col("Symbol").alias("ticker"))
    endpoints = [e for f, e in (("prices", P.DAILY), ("overviews", P.OVERVIEW), ("income", P.INCOME),
                                ("balance", P.BALANCE)) if f in feeds]
    if "prices" in feeds:
        endpoints.append(P.OVERVIEW)
    landed = feed_payloads.filter(F.col("endpoint").isin(*set(endpoints))).join(chosen, "ticker", "left_semi")
    # The ranking file is written in rank order: part files follow the range-partitioned sort.
    out = {"tickers.csv": rank_universe(universe).orderBy("Rank")}
    if "overviews" in feeds:
        out["companies.csv"] = exports.company_rows(landed)
    if "prices" in feeds:
        out["stock_data.csv"] = exports.stock_rows(landed, days)
    if "income" in feeds and "balance" in feeds:
        merged = P.merge_statements(landed)
        out["financials.csv"] = exports.financial_rows(landed, merged=merged)
        out[MATCHED] = merged.filter("Matched").select("Ticker", "FiscalDate")
    return out


def write_extract(staged: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write every staging DataFrame under ``out_dir`` as a CSV file set; returns the rows of each, counted on the way.

    The entry ``matched_statements`` counts the income quarters that found a balance sheet; it has no file.
    """
    rows = {}
    for name, df in staged.items():
        seen = Observation()
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if name == MATCHED:
            counted.write.format("noop").mode("overwrite").save()
        else:
            staging.write_staging_csv(counted, f"{out_dir.rstrip('/')}/{name}")
        rows[name] = seen.get["rows"]
    return rows


def extract_summary(staged: dict[str, DataFrame]) -> DataFrame:
    """``staging_file, rows`` for every staging DataFrame, as one lazy aggregation.

    The row named ``matched_statements`` counts the income quarters that found a balance sheet.
    """
    parts = [df.select(F.lit(name).alias("staging_file")) for name, df in staged.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("staging_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fetch_backlog(listed: DataFrame, feed_payloads: DataFrame, wait: int = 12) -> DataFrame:
    """What the next extract has to fetch: every ticker and feed without a usable response, largest companies first.

    ``StartSecond`` spaces the calls ``wait`` seconds apart. ``State`` is ``failed`` where
    all responses so far were unusable and ``never`` where there is none.
    """
    symbols = listed.groupBy("Symbol").agg(F.max("MarketCap").alias("MarketCap"))
    wanted = symbols.select("Symbol", "MarketCap", F.posexplode(F.array(*map(F.lit, ENDPOINTS))).alias("feed", "Endpoint"))
    tried = P.checked_payloads(feed_payloads).groupBy(F.col("ticker").alias("Symbol"), F.col("endpoint").alias("Endpoint")) \
        .agg(F.bool_or(F.col("reason").isNull()).alias("usable"), F.max("fetched_at").alias("LastTry"))
    missing = wanted.join(tried, ["Symbol", "Endpoint"], "left").filter("usable is null or not usable")
    ordered = positions(missing, [F.col("MarketCap").desc(), F.col("Symbol").asc(), F.col("feed").asc()], out="Position")
    return ordered.select("Position", "Symbol", "Endpoint", "MarketCap",
                          F.when(F.col("usable").isNull(), "never").otherwise("failed").alias("State"), "LastTry",
                          ((F.col("Position") - 1) * wait).alias("StartSecond"))
