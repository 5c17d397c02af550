"""The warehouse reports, as lazy DataFrames over the star.

"Latest" has two meanings, kept on purpose: the ranking, sector and revenue reports use
the table-wide latest day (a ticker that stopped trading drops out), while the
financial pages use each company's own latest quarter.

Units follow the report columns: ``…T`` is trillions, ``…B`` billions, margins times 100
where the name says percent. Money is summed as decimals and converted to double once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.dates import date_of_key, quarter_of_key, year_of_key
from stockyard.operators.keys import current_companies
from stockyard.operators.numbering import competition_rank, positions
from stockyard.operators.snapshots import latest_per_group, latest_snapshot


def _dbl(c, scale: float = 1.0):
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / scale if scale != 1.0 else col.cast("double")


def _current(dim: DataFrame) -> DataFrame:
    return current_companies(dim).select(
        "company_key", F.col("ticker").alias("Ticker"), F.col("company_name").alias("CompanyName"),
        F.col("sector").alias("Sector"), F.col("industry").alias("Industry"))


def latest_prices(daily_stock: DataFrame, latest_day: int | None = None) -> DataFrame:
    """Price rows on the table-wide latest trading day."""
    return latest_snapshot(daily_stock, value=latest_day).select(
        "stock_fact_key", "date_key", "company_key", "close_price", "volume", "market_cap")


def latest_statements(financial_facts: DataFrame) -> DataFrame:
    """Each company key's statement rows on its own latest quarter end."""
    return latest_per_group(financial_facts).select(
        "financial_key", "date_key", "company_key", "revenue", "net_income", "gross_margin", "net_margin")


def _latest_day_companies(daily_stock: DataFrame, company_dim: DataFrame, latest_day: int | None = None) -> DataFrame:
    return (latest_snapshot(daily_stock, value=latest_day).select("company_key", "market_cap")
            .join(_current(company_dim), "company_key"))


def sector_breakdown(daily_stock: DataFrame, company_dim: DataFrame, approximate: bool = False,
                     latest_day: int | None = None) -> DataFrame:
    """Per sector: distinct tickers and total market cap (trillions) on the latest day.

    Sectors group as exact text; a null sector is one group. The distinct count is
    planned as a two-level aggregation (sector, ticker) then sector, so a big sector
    spreads over its tickers. ``approximate`` swaps the exact count for a HyperLogLog++
    estimate (about 1% standard error), for very large universes.
    """
    base = _latest_day_companies(daily_stock, company_dim, latest_day)
    count = (F.approx_count_distinct("Ticker", rsd=0.01) if approximate else F.countDistinct("Ticker"))
    return (base.groupBy("Sector")
            .agg(count.cast("bigint").alias("Companies"),
                 _dbl(F.sum("market_cap"), 1e12).alias("TotalMarketCapT"))
            .orderBy(F.col("TotalMarketCapT").desc(), F.col("Sector").asc_nulls_first()))


def market_cap_ranking(daily_stock: DataFrame, company_dim: DataFrame, n: int = 50,
                       latest_day: int | None = None) -> DataFrame:
    """Top ``n`` current companies by market cap on the latest day, with tied ranks.

    The cut is taken first (a top-k, planned as TakeOrderedAndProject with no global
    sort), then ranked: every row with a larger cap is inside the cut, so the ranks
    are the same as ranking the whole day.
    """
    top = (_latest_day_companies(daily_stock, company_dim, latest_day)
           .orderBy(F.col("market_cap").desc(), F.col("Ticker").asc(), F.col("company_key").asc())
           .limit(n))
    ranked = top.withColumn("Rank", F.rank().over(Window.orderBy(F.col("market_cap").desc())))
    return (ranked.select("Ticker", "CompanyName", "Sector", _dbl("market_cap", 1e12).alias("MarketCapT"),
                          F.col("Rank").cast("int").alias("Rank"))
            .orderBy("Rank", "Ticker"))


def companies_with_market_cap(company_dim: DataFrame, daily_stock: DataFrame,
                              latest_day: int | None = None) -> DataFrame:
    """Every current company with its latest-day market cap in billions (0 when it has no row)."""
    snap = latest_snapshot(daily_stock, value=latest_day).select("company_key", "market_cap")
    rows = _current(company_dim).join(snap, "company_key", "left").withColumn(
        "MarketCapB", F.coalesce(_dbl("market_cap", 1e9), F.lit(0.0)))
    numbered = positions(rows, [F.col("Ticker").asc(), F.col("company_key").asc()], out="RowNumber")
    return (numbered.select(F.col("RowNumber").cast("int").alias("RowNumber"), "Ticker", "CompanyName", "Sector",
                            "Industry", "MarketCapB")
            .orderBy("RowNumber"))


def latest_financials(financial_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Each current company's own latest quarter: billions and percent, by revenue descending."""
    latest = latest_per_group(financial_facts)
    rows = latest.join(_current(company_dim), "company_key")
    return (rows.select("Ticker", "CompanyName", _dbl("revenue", 1e9).alias("RevenueB"),
                        _dbl("net_income", 1e9).alias("NetIncomeB"),
                        (_dbl("gross_margin") * 100).alias("GrossMargin"),
                        (_dbl("net_margin") * 100).alias("NetMargin"),
                        (_dbl("roe") * 100).alias("ROE"), (_dbl("roa") * 100).alias("ROA"),
                        "company_key")
            .orderBy(F.col("RevenueB").desc(), "Ticker", "company_key").drop("company_key"))


def sector_analysis(daily_stock: DataFrame, financial_facts: DataFrame, company_dim: DataFrame,
                    latest_day: int | None = None) -> DataFrame:
    """Sector breakdown on the latest day plus unweighted means of each company's own latest quarter.

    The latest quarter per company is computed first and reduced to one row per company
    key (sums and a count), so the left join cannot repeat a price row and the means are
    over matched statements only; sectors without statements get null means.
    """
    base = _latest_day_companies(daily_stock, company_dim, latest_day)
    fin = (latest_per_group(financial_facts).groupBy("company_key")
           .agg(F.sum("revenue").alias("rev"), F.sum("gross_margin").alias("gm"),
                F.sum("net_margin").alias("nm"), F.count(F.lit(1)).alias("nfin")))
    rows = base.join(fin, "company_key", "left")
    nfin = F.sum("nfin")
    return (rows.groupBy("Sector")
            .agg(F.countDistinct("Ticker").cast("bigint").alias("Companies"),
                 _dbl(F.sum("market_cap"), 1e12).alias("TotalMarketCapT"),
                 (F.try_divide(_dbl(F.sum("rev")), nfin) / 1e9).alias("AvgRevenueB"),
                 (F.try_divide(_dbl(F.sum("gm")), nfin) * 100).alias("AvgGrossMargin"),
                 (F.try_divide(_dbl(F.sum("nm")), nfin) * 100).alias("AvgNetMargin"))
            .orderBy(F.col("TotalMarketCapT").desc(), F.col("Sector").asc_nulls_first()))


def sector_peer_comparison(financial_facts: DataFrame, valuation_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Each current company's latest valuation and profitability beside the exact medians of its sector.

    The latest rows are those of the ticker under any of its versions; older rows do not fill in what is missing.
    """
    current = company_dim.filter("is_current").groupBy("ticker").agg(
        F.max(F.struct("company_key", "company_name", "sector")).alias("c"))

    def latest(fact: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
        newest = F.max(F.struct("date_key", (-F.col(key)).alias("key"), *columns)).alias("f")
        return fact.join(company_dim.select("company_key", "ticker"), "company_key").groupBy("ticker").agg(newest) \
            .select("ticker", *[_dbl(f"f.{c}").alias(name) for c, name in columns.items()])

    rows = (current.join(latest(valuation_facts, "valuation_key", {"pe_ratio": "PE", "price_to_sales": "PriceToSales"}), "ticker", "left")
            .join(latest(financial_facts, "financial_key", {"net_margin": "NetMargin", "roe": "ROE"}), "ticker", "left")
            .select(F.col("ticker").alias("Ticker"), F.col("c.company_name").alias("CompanyName"), F.col("c.sector").alias("Sector"),
                    "PE", "PriceToSales", "NetMargin", "ROE"))
    measures = ("PE", "PriceToSales", "NetMargin", "ROE")
    # One row per sector.
    medians = rows.groupBy(F.col("Sector").alias("of")).agg(
        F.count(F.lit(1)).alias("Peers"), *[F.median(m).alias(f"Sector{m}") for m in measures])
    return rows.join(F.broadcast(medians), F.col("Sector").eqNullSafe(F.col("of"))).select(
        "Ticker", "CompanyName", "Sector", "Peers", *[c for m in measures for c in (m, f"Sector{m}")])


def sector_performance(financial_facts: DataFrame, valuation_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Revenue, net income (billions) and mean P/E per sector and calendar quarter.

    Statements of current companies joined to valuations of the same company and date;
    a statement with two valuations counts twice, as an inner join does.
    """
    cur = current_companies(company_dim).select("company_key", F.col("sector").alias("Sector"))
    val = valuation_facts.select("company_key", "date_key", "pe_ratio")
    rows = (financial_facts.select("company_key", "date_key", "revenue", "net_income")
            .join(cur, "company_key").join(val, ["company_key", "date_key"]))
    return (rows.groupBy("Sector", year_of_key("date_key").alias("Year"), quarter_of_key("date_key").alias("Quarter"))
            .agg(_dbl(F.sum("revenue"), 1e9).alias("TotalRevenueBillions"),
                 F.try_divide(_dbl(F.sum("pe_ratio")), F.count("pe_ratio")).alias("AvgPE"),
                 _dbl(F.sum("net_income"), 1e9).alias("TotalNetIncomeBillions"))
            .select("Sector", F.col("Year").cast("int"), F.col("Quarter").cast("int"),
                    "TotalRevenueBillions", "AvgPE", "TotalNetIncomeBillions")
            .orderBy(F.col("Year").desc(), F.col("Quarter").desc(), F.col("Sector").asc_nulls_first()))


def sector_list(company_dim: DataFrame) -> DataFrame:
    """Distinct sectors of current companies as exact text; null first, then byte order."""
    return (current_companies(company_dim).select(F.col("sector").alias("Sector")).distinct()
            .orderBy(F.col("Sector").asc_nulls_first()))


def company_directory(company_dim: DataFrame, sector: str | None = None) -> DataFrame:
    """Current companies, optionally of one sector (exact text), by ticker."""
    rows = current_companies(company_dim)
    if sector is not None:
        rows = rows.filter(F.col("sector") == F.lit(sector))
    return (rows.select(F.col("ticker").alias("Ticker"), F.col("company_name").alias("CompanyName"),
                        F.col("sector").alias("Sector"), F.col("industry").alias("Industry"),
                        F.col("ceo").alias("CEO"), F.col("headquarters").alias("Headquarters"),
                        F.col("employees").alias("Employees"), F.col("market_cap_tier").alias("MarketCapTier"),
                        "company_key")
            .orderBy("Ticker", "company_key").drop("company_key"))


def company_list(company_dim: DataFrame) -> DataFrame:
    """Ticker and name of every current company, by ticker."""
    return (current_companies(company_dim)
            .select(F.col("ticker").alias("Ticker"), F.col("company_name").alias("CompanyName"), "company_key")
            .orderBy("Ticker", "company_key").drop("company_key"))


def market_cap_ranking_history(daily_stock: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Every day's market cap ranking of current companies over the whole price history.

    Ranks come from :func:`competition_rank`, which never puts a whole day in one task.
    """
    rows = daily_stock.select("company_key", "date_key", "market_cap").join(_current(company_dim), "company_key")
    # date_key and market_cap are never null in the daily fact.
    ranked = competition_rank(rows, "market_cap", group=["date_key"], out="Ranking", nullable=False)
    return (ranked.select(date_of_key("date_key").alias("FullDate"), "Ticker", "CompanyName",
                          _dbl("market_cap", 1e12).alias("MarketCapTrillions"), "Ranking", "company_key")
            .orderBy(F.col("FullDate").desc(), "Ranking", "Ticker", "company_key").drop("company_key"))


# Growth in hundredths of a percent without its sign, rounded half up in whole numbers of cents; null after zero revenue.
_HUNDREDTHS = """(cast(abs(annual - prior) * 100 as decimal(33,0)) * 20000
                 + cast(abs(prior) * 100 as decimal(33,0))) div nullif(cast(abs(prior) * 100 as decimal(33,0)) * 2, 0)"""


def yoy_revenue_growth(financial_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Annual revenue per ticker and calendar year against the previous year present.

    All company versions count, so a ticker's history survives type 2 changes. The
    window over a ticker's years holds one row per year, however large the fact.
    """
    rows = financial_facts.select("company_key", "date_key", "revenue").join(
        company_dim.select("company_key", F.col("ticker").alias("Ticker")), "company_key")
    annual = rows.groupBy("Ticker", year_of_key("date_key").alias("Year")).agg(F.sum("revenue").alias("annual"))
    prior = F.lag("annual").over(Window.partitionBy("Ticker").orderBy("Year"))
    growth = (annual.withColumn("prior", prior).filter(F.col("prior").isNotNull())
              .withColumn("YoYGrowthPct",
                          (F.signum((F.col("annual") - F.col("prior")) * F.signum("prior")) * F.expr(_HUNDREDTHS) / 100)
                          .cast("double")))
    return (growth.select("Ticker", F.col("Year").cast("int"), _dbl("annual", 1e9).alias("RevenueBillions"),
                          "YoYGrowthPct")
            .orderBy(F.col("Year").desc(), F.col("YoYGrowthPct").desc_nulls_last(), "Ticker"))


def top_revenue(financial_facts: DataFrame, company_dim: DataFrame, n: int = 20,
                latest_quarter: int | None = None) -> DataFrame:
    """Top ``n`` current companies by revenue in the table-wide latest quarter; ratios as fractions."""
    rows = latest_snapshot(financial_facts, value=latest_quarter).join(_current(company_dim), "company_key")
    return (rows.orderBy(F.col("revenue").desc(), F.col("Ticker").asc(), F.col("company_key").asc()).limit(n)
            .select("Ticker", "CompanyName", _dbl("revenue", 1e9).alias("RevenueB"),
                    _dbl("net_income", 1e9).alias("NetIncomeB"), _dbl("gross_margin").alias("GrossMargin"),
                    _dbl("net_margin").alias("NetMargin"), _dbl("roe").alias("ROE"), _dbl("roa").alias("ROA")))


def price_history(daily_stock: DataFrame, company_dim: DataFrame, ticker: str | None = None,
                  n: int = 100) -> DataFrame:
    """The newest ``n`` price rows of current companies, optionally of one ticker (exact text)."""
    cur = _current(company_dim)
    if ticker is not None:
        cur = cur.filter(F.col("Ticker") == F.lit(ticker))
    # The day of the n-th newest row, found on the key columns, limits what the wide scan reads.
    newest = daily_stock.select("company_key", "date_key").join(cur, "company_key").orderBy(F.col("date_key").desc()).limit(n)
    first_day = newest.agg(F.coalesce(F.min("date_key"), F.lit(0))).scalar()
    rows = daily_stock.filter(F.col("date_key") >= first_day).join(cur, "company_key")
    return (rows.orderBy(F.col("date_key").desc(), F.col("Ticker").asc(), F.col("company_key").asc()).limit(n)
            .select("Ticker", date_of_key("date_key").alias("FullDate"), F.col("open_price").alias("OpenPrice"),
                    F.col("high_price").alias("HighPrice"), F.col("low_price").alias("LowPrice"),
                    F.col("close_price").alias("ClosePrice"), F.col("volume").alias("Volume"),
                    _dbl("market_cap", 1e9).alias("MarketCapB"), F.col("daily_return").alias("DailyReturn")))


def stale_tickers(daily_stock: DataFrame, company_dim: DataFrame, latest_day: int | None = None) -> DataFrame:
    """Current companies with no price row on the latest day, with their own last day.

    ``days_behind`` counts the trading days of the whole table after the company's last
    day. The distinct trading days are bounded by the calendar (a few hundred per year),
    so that table is numbered in one window and broadcast.
    """
    keys = daily_stock.select("company_key", "date_key")
    on_latest = latest_snapshot(keys, value=latest_day).select("company_key")
    stale = current_companies(company_dim).select("company_key", "ticker").join(on_latest, "company_key", "left_anti")
    last = keys.groupBy("company_key").agg(F.max("date_key").alias("last_date_key"))
    days = keys.select("date_key").distinct().withColumn(
        "days_behind", (F.row_number().over(Window.orderBy(F.col("date_key").desc())) - 1).cast("bigint"))
    rows = stale.join(last, "company_key", "left").join(
        F.broadcast(days.withColumnRenamed("date_key", "last_date_key")), "last_date_key", "left")
    return rows.select("company_key", "ticker", F.col("last_date_key").cast("int"), "days_behind")


def one_decimal(c):
    """Fixed one-decimal text of a number, without digit grouping; null stays null."""
    return F.call_function("format_number", c, F.lit("0.0"))


def _fmt_money(c, suffix: str):
    return F.when(c.isNotNull(), F.concat(F.lit("$"), one_decimal(c), F.lit(suffix)))


def format_report(report: DataFrame, numbers: tuple = (), billions: tuple = (), trillions: tuple = (),
                  percents: tuple = (), percent_scale: float = 1.0, cut: dict | None = None) -> DataFrame:
    """Add display text columns (``<name>Text``) to a report.

    Numbers get one decimal, money a ``$`` and a ``B`` or ``T`` suffix, percents a ``%``
    after multiplying by ``percent_scale`` (1 for values already in percent). Text
    columns in ``cut`` (name → width) longer than the width are cut there and get
    ``..``. Nulls stay null. Rounding is to nearest with ties to even on the double,
    so 0.25 shows as 0.2, as C's printf does.
    """
    out = report
    for c in numbers:
        out = out.withColumn(f"{c}Text", one_decimal(F.col(c).cast("double")))
    for c in billions:
        out = out.withColumn(f"{c}Text", _fmt_money(F.col(c).cast("double"), "B"))
    for c in trillions:
        out = out.withColumn(f"{c}Text", _fmt_money(F.col(c).cast("double"), "T"))
    for c in percents:
        v = F.col(c).cast("double") * percent_scale
        out = out.withColumn(f"{c}Text", F.when(v.isNotNull(), F.concat(one_decimal(v), F.lit("%"))))
    for c, width in (cut or {}).items():
        col = F.col(c)
        out = out.withColumn(f"{c}Text", F.when(F.length(col) > width,
                                                 F.concat(F.substring(col, 1, width), F.lit(".."))).otherwise(col))
    return out


def console_reports(daily_stock: DataFrame, financial_facts: DataFrame, company_dim: DataFrame,
                    latest_day: int | None = None, latest_quarter: int | None = None) -> dict[str, DataFrame]:
    """The three reports the warehouse job prints, with their display columns.

    ``latest_day`` and ``latest_quarter``, when known, are used as literal filters.
    """
    ranking = format_report(market_cap_ranking(daily_stock, company_dim, latest_day=latest_day),
                            trillions=("MarketCapT",), cut={"CompanyName": 28, "Sector": 18})
    sectors = format_report(sector_breakdown(daily_stock, company_dim, latest_day=latest_day),
                            trillions=("TotalMarketCapT",))
    revenue = format_report(top_revenue(financial_facts, company_dim, latest_quarter=latest_quarter),
                            billions=("RevenueB", "NetIncomeB"),
                            percents=("GrossMargin", "NetMargin", "ROE", "ROA"), percent_scale=100, cut={"CompanyName": 23})
    return {"market_cap_ranking": ranking, "sector_breakdown": sectors, "top_revenue": revenue}


def report_lines(sectors: DataFrame, revenue: DataFrame) -> DataFrame:
    """The sector breakdown and the top-revenue report as numbered lines of one table.

    Both reports are small: one row per sector, and a top-n cut.
    """
    by_total = Window.orderBy(F.col("TotalMarketCapT").desc(), F.col("Sector").asc_nulls_first())
    # The top-n cut comes in its own order, which also tells companies with one ticker and revenue apart.
    revenue = revenue.withColumn("place", F.monotonically_increasing_id())
    by_revenue = Window.orderBy("place")
    first = sectors.select(F.lit("sector_breakdown").alias("Report"), F.row_number().over(by_total).alias("Position"),
                           "Sector", "Companies", "TotalMarketCapT")
    second = revenue.select(F.lit("top_revenue").alias("Report"), F.row_number().over(by_revenue).alias("Position"),
                            "Ticker", "CompanyName", "RevenueB", "NetIncomeB", "GrossMargin", "NetMargin", "ROE", "ROA")
    return first.unionByName(second, allowMissingColumns=True)


VALUATION_COLUMNS = (("pe_ratio", "PERatio"), ("forward_pe", "ForwardPE"), ("peg_ratio", "PEGRatio"),
                     ("price_to_sales", "PriceToSales"), ("price_to_book", "PriceToBook"),
                     ("ev_to_ebitda", "EVToEBITDA"), ("ev_to_revenue", "EVToRevenue"),
                     ("dividend_yield", "DividendYield"), ("beta", "Beta"), ("short_ratio", "ShortRatio"))


def latest_valuations(valuation_facts: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Each current company's valuation ratios on its own latest valuation date, by ticker."""
    rows = latest_per_group(valuation_facts).join(_current(company_dim), "company_key")
    return (rows.select("Ticker", "CompanyName", date_of_key("date_key").alias("FullDate"),
                        *[F.col(c).alias(a) for c, a in VALUATION_COLUMNS], "company_key", "valuation_key")
            .orderBy("Ticker", "company_key", "valuation_key").drop("company_key", "valuation_key"))
