"""Reports over the whole price history: risk, the list of largest companies, derived valuations.

All of them follow a ticker across its company versions. After repeated ticker-days are removed a
ticker has one row per day at most, so windows over one ticker are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockyard.operators.dedupe import first_per_key
from stockyard.operators.keys import stored_ticker_keys, ticker_of_key
from stockyard.plans.checks import dedupe_daily_stock_by_ticker
from stockyard.session import write_once

TRADING_DAYS = 252


def _by_day() -> WindowSpec:
    """The rows of a ticker in the order of their days."""
    return Window.partitionBy("Ticker").orderBy("date_key")


def company_risk_report(daily_stock: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Return, yearly volatility, largest drawdown and market beta of each ticker with two or more returns.

    A day's market return is the mean of its returns, weighted by market cap at the previous price.
    The returns are stored once, as both the market and the tickers are computed from them.
    """
    prices = dedupe_daily_stock_by_ticker(daily_stock, company_dim).filter("close_price > 0").select(
        "Ticker", "date_key", F.col("close_price").cast("double").alias("close"), "market_cap")
    moves = write_once(prices.select(
        "Ticker", "date_key", "close", (F.col("close") / F.lag("close").over(_by_day()) - 1).alias("return"),
        F.lag("market_cap").over(_by_day()).alias("weight"), F.max("close").over(_by_day()).alias("peak")))
    weighted = F.sum(F.col("return") * F.col("weight").cast("double"))
    market = moves.filter("return is not null").groupBy("date_key").agg(
        F.try_divide(weighted, F.sum("weight").cast("double")).alias("market"))
    # One row per trading day.
    rows = moves.join(F.broadcast(market), "date_key", "left").withColumn(
        "market", F.when(F.col("return").isNotNull(), F.col("market")))
    return (rows.groupBy("Ticker")
            .agg(F.count("return").alias("Returns"),
                 (F.max_by("close", "date_key") / F.min_by("close", "date_key") - 1).alias("TotalReturn"),
                 (F.stddev_samp("return") * F.sqrt(F.lit(TRADING_DAYS))).alias("Volatility"),
                 F.max(1 - F.col("close") / F.col("peak")).alias("MaxDrawdown"),
                 F.try_divide(F.covar_pop("return", "market"), F.var_pop("market")).alias("Beta"))
            .filter("Returns >= 2"))


def top_companies_changes(daily_stock: DataFrame, company_dim: DataFrame, n: int = 500) -> DataFrame:
    """Who enters and who leaves the ``n`` largest companies from one trading day to the next.

    ``PricedBoth`` is false where the ticker has no price on one of the two days, so that it
    appeared or vanished instead of changing its rank.
    """
    prices = dedupe_daily_stock_by_ticker(daily_stock, company_dim).select(
        "Ticker", "date_key", "market_cap", F.lag("date_key").over(_by_day()).alias("priced_before"),
        F.lead("date_key").over(_by_day()).alias("priced_after"))
    by_cap = Window.partitionBy("date_key").orderBy(F.col("market_cap").desc(), F.col("Ticker").asc())
    listed = prices.withColumn("Place", F.row_number().over(by_cap)).filter(F.col("Place") <= n)
    # One row per trading day.
    all_days = Window.orderBy("date_key")
    days = stored_ticker_keys(daily_stock, company_dim).select("date_key").distinct().select(
        "date_key", F.lag("date_key").over(all_days).alias("day_before"), F.lead("date_key").over(all_days).alias("day_after"))
    rows = listed.select("*", F.lag("date_key").over(_by_day()).alias("listed_before"),
                         F.lead("date_key").over(_by_day()).alias("listed_after")).join(F.broadcast(days), "date_key")

    def change(name: str, later_day: str, other: str) -> Column:
        other_day = F.col(f"day_{other}")
        return F.when(other_day.isNotNull() & ~F.col(f"listed_{other}").eqNullSafe(other_day), F.struct(
            F.col(later_day).alias("date_key"), "Ticker", F.lit(name).alias("Change"), "Place",
            F.col("market_cap").alias("MarketCap"), F.col(f"priced_{other}").eqNullSafe(other_day).alias("PricedBoth")))

    return rows.select(F.inline(F.array_compact(F.array(change("entered", "date_key", "before"),
                                                        change("left", "day_after", "after")))))


def top_companies_index(daily_stock: DataFrame, company_dim: DataFrame, n: int = 500, base: float = 1000.0) -> DataFrame:
    """The ``n`` largest companies as one index: its members, return and level on every trading day.

    A day's return is that of the companies that were members on the day before and have a price on both days,
    weighted by their earlier market cap. So a company that enters or leaves never moves the level by itself.
    """
    prices = dedupe_daily_stock_by_ticker(daily_stock, company_dim).filter("close_price > 0").select(
        "Ticker", "date_key", F.col("close_price").cast("double").alias("close"), "market_cap")
    # One row per trading day, so windows over all days are bounded by the calendar.
    all_days = Window.orderBy("date_key")
    days = prices.select("date_key").distinct().withColumn("next_day", F.lead("date_key").over(all_days))
    by_cap = Window.partitionBy("date_key").orderBy(F.col("market_cap").desc(), F.col("Ticker").asc())
    members = write_once(prices.withColumn("Place", F.row_number().over(by_cap)).filter(F.col("Place") <= n))
    held = members.join(F.broadcast(days), "date_key").select(
        "Ticker", F.col("next_day").alias("date_key"), F.col("close").alias("before"), F.col("market_cap").cast("double").alias("weight"))
    gain = F.sum((F.col("close") / F.col("before") - 1) * F.col("weight"))
    moves = held.join(prices.select("Ticker", "date_key", "close"), ["Ticker", "date_key"]).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("Compared"), F.when(F.sum("weight") > 0, F.try_divide(gain, F.sum("weight"))).alias("Return"))
    sizes = members.groupBy("date_key").agg(F.count(F.lit(1)).alias("Members")).join(moves, "date_key", "left").fillna(0)
    return sizes.select("date_key", "Members", "Compared", "Return",
                        (base * F.product(1 + F.col("Return")).over(all_days)).alias("Level"))


def _trailing_years(financial_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Each statement of a ticker with the sums of its last four; ``whole`` if just these lie within twelve months."""
    stored = financial_facts.join(ticker_of_key(company_dim).withColumnRenamed("ticker", "Ticker"), "company_key").select(
        "Ticker", "date_key", "financial_key", "revenue", "net_income", "ebitda", "total_assets", "total_liabilities",
        "total_debt", "cash_and_equivalents")
    month = F.expr("date_key div 10000 * 12 + date_key div 100 % 100")
    rows = first_per_key(stored, ["Ticker", "date_key"], ["financial_key"]).withColumn("month", month)
    oldest = F.col("month") - 11
    whole = (F.lag("month", 3).over(_by_day()) >= oldest) & F.coalesce(F.lag("month", 4).over(_by_day()) < oldest, F.lit(True))
    last_four = _by_day().rowsBetween(-3, 0)
    return rows.select(
        "Ticker", "date_key", F.struct(
            F.coalesce(whole, F.lit(False)).alias("whole"),
            *[F.sum(c).over(last_four).alias(c) for c in ("revenue", "net_income", "ebitda")],
            (F.col("total_assets") - F.col("total_liabilities")).alias("book"),
            (F.col("total_debt") - F.col("cash_and_equivalents")).alias("net_debt")).alias("q"))


def derive_valuations(daily_stock: DataFrame, financial_facts: DataFrame, valuation_facts: DataFrame,
                      company_dim: DataFrame) -> DataFrame:
    """Valuation ratios of every priced day that has none stored, from the last four quarterly statements.

    Each price meets the latest statement on or before its day by sorting both into one
    sequence per ticker. Days without exactly four statements in the trailing year get no row;
    a ratio is null when its divisor is not above 0 or it does not fit its column.
    """
    prices = dedupe_daily_stock_by_ticker(daily_stock, company_dim).filter("market_cap > 0").select(
        "Ticker", "date_key", "company_key", "market_cap")
    stored = stored_ticker_keys(valuation_facts, company_dim).withColumnRenamed("ticker", "Ticker")
    events = prices.join(stored, ["Ticker", "date_key"], "left_anti").unionByName(
        _trailing_years(financial_facts, company_dim), allowMissingColumns=True)
    # A statement counts from its own day on: the default frame takes in all rows of the day.
    latest = F.max(F.when(F.col("q").isNotNull(), F.struct("date_key", "q"))).over(_by_day())
    rows = events.withColumn("q", latest["q"]).filter("company_key is not null and q.whole")

    def ratio(value: Column, divisor: str) -> Column:
        return F.when(F.col(f"q.{divisor}") > 0, value / F.col(f"q.{divisor}")).try_cast("decimal(10,2)").alias

    cap, enterprise = F.col("market_cap"), F.col("market_cap") + F.col("q.net_debt")
    return rows.select("date_key", F.col("company_key").cast("bigint").alias("company_key"),
                       ratio(cap, "net_income")("pe_ratio"), ratio(cap, "revenue")("price_to_sales"),
                       ratio(cap, "book")("price_to_book"), ratio(enterprise, "ebitda")("ev_to_ebitda"),
                       ratio(enterprise, "revenue")("ev_to_revenue"))
