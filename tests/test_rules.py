"""Rounding, year range, valuation load and display rules that reports and loads promise."""

import os

from pyspark.sql import functions as F

from stockyard.functions.numeric import lenient_decimal
from stockyard.plans import loads, reports
from stockyard.plans import warehouse as W
from tests.test_warehouse import _copy_star, read_table


def test_decimal_text_is_rounded_once(spark):
    df = spark.createDataFrame([("0.00499999999999",), ("12.345",), ("0.005",)], "x string")
    got = [str(r[0]) for r in df.select(lenient_decimal("x", 12, 2)[0]).collect()]
    assert got == ["0.00", "12.35", "0.01"]


def test_growth_halves_round_up(spark):
    dim = spark.createDataFrame([(1, "AA"), (2, "BB"), (3, "CC")], "company_key bigint, ticker string")
    rows = [(1, 20240331, "2000.00"), (1, 20250331, "2020.10"), (2, 20240331, "2000.00"), (2, 20250331, "1979.90"),
            (3, 20240331, "0.00"), (3, 20250331, "5.00")]
    facts = spark.createDataFrame(rows, "company_key bigint, date_key int, revenue string") \
        .withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))
    got = {r.Ticker: r.YoYGrowthPct for r in reports.yoy_revenue_growth(facts, dim).collect()}
    assert got == {"AA": 1.01, "BB": -1.01, "CC": None}


def test_fractions_show_as_percent_and_caps_as_dollars(spark):
    df = spark.createDataFrame([(0.1843, 1.25)], "NetMargin double, MarketCapT double")
    row = reports.format_report(df, trillions=("MarketCapT",), percents=("NetMargin",), percent_scale=100).first()
    assert (row.NetMarginText, row.MarketCapTText) == ("18.4%", "$1.2T")


def test_year_range_follows_the_calendar(spark):
    dim = spark.createDataFrame([(1, "AA", True)], "company_key bigint, ticker string, is_current boolean")
    staged = spark.createDataFrame([("f", 2, "AA", "2027-03-01", *["1"] * 7)],
                                   "source_file string, line_no bigint, ticker string, trade_date string, open_price string, "
                                   "high_price string, low_price string, close_price string, volume string, market_cap string, "
                                   "daily_return string")
    assert loads.classify_lines(staged, dim, loads.QUOTES).first().reason == "bad_date"
    assert loads.classify_lines(staged, dim, loads.QUOTES, (1995, 2030)).first().reason is None


def test_valuations_fill_a_fresh_warehouse_once(spark, scratch, sf001):
    wh = W.Warehouse(spark, os.path.join(scratch, "wh"))
    W.create_star_schema(wh)
    wh.append("company_dim", read_table(spark, sf001, "company_dim"))
    wh.append("financial_facts", read_table(spark, sf001, "financial_facts"))
    payloads = read_table(spark, sf001, "feed_payloads")
    added = W.run_valuation_load(wh, payloads)
    assert added > 0 and wh.read("valuation_facts").count() == added
    assert W.run_valuation_load(wh, payloads) == 0


def test_appended_keys_count_for_the_largest(spark, scratch, sf001):
    wh = W.Warehouse(spark, os.path.join(scratch, "marks"))
    W.create_star_schema(wh)
    _copy_star(spark, wh, sf001)
    W.run_fact_load(wh, read_table(spark, sf001, "staged_quotes"), loads.QUOTES)
    high = wh.largest("daily_stock", "stock_fact_key") + 500
    wh.append("daily_stock", wh.read("daily_stock").limit(1).withColumn("stock_fact_key", F.lit(high)))
    assert wh.largest("daily_stock", "stock_fact_key") == high
