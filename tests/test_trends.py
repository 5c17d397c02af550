import os

import pytest

from stockyard import jobs
from stockyard.plans import extract, trends, trends_sql
from stockyard.plans import warehouse as W
from stockyard.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    ("calendar_coverage", trends_sql.CALENDAR_COVERAGE_SQL),
    ("company_risk_report", trends_sql.COMPANY_RISK_REPORT_SQL),
    ("top_companies_changes", trends_sql.TOP_COMPANIES_CHANGES_SQL),
    ("derive_valuations", trends_sql.DERIVE_VALUATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, statement):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, statement)


def _prices(spark, rows):
    """Price rows from ``(company_key, date_key, close, market cap)``."""
    return spark.createDataFrame([(i, d, k, str(c), str(m)) for i, (k, d, c, m) in enumerate(rows)],
                                 "stock_fact_key bigint, date_key int, company_key bigint, close_price string, market_cap string") \
        .selectExpr("stock_fact_key", "date_key", "company_key", "cast(close_price as decimal(12,2)) close_price",
                    "cast(market_cap as decimal(18,2)) market_cap")


def test_list_changes_tell_rank_changes_from_missing_prices(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "company_key bigint, ticker string")
    prices = _prices(spark, [(1, 20250102, 1, 30), (2, 20250102, 1, 20), (3, 20250102, 1, 10),
                             (1, 20250103, 1, 30), (2, 20250103, 1, 5), (3, 20250103, 1, 10),
                             (2, 20250106, 1, 9), (3, 20250106, 1, 10)])
    got = {tuple(r)[:4] + (r.PricedBoth,) for r in trends.top_companies_changes(prices, dim, 2).collect()}
    assert got == {(20250103, "C", "entered", 2, True), (20250103, "B", "left", 2, True),
                   (20250106, "A", "left", 1, False), (20250106, "B", "entered", 2, True)}


def test_risk_follows_a_ticker_across_versions(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "company_key bigint, ticker string")
    prices = _prices(spark, [(1, 20250102, 100, 10), (1, 20250103, 50, 10), (2, 20250106, 75, 10), (3, 20250102, 1, 1)])
    row, = trends.company_risk_report(prices, dim).collect()
    assert (row.Ticker, row.Returns, row.TotalReturn, row.MaxDrawdown) == ("A", 2, -0.25, 0.5)
    assert row.Beta == pytest.approx(1.0)


def test_backlog_lists_missing_and_failed_feeds_once(spark):
    listed = spark.createDataFrame([("BIG", 9.0), ("BIG", 7.0), ("SMALL", 1.0)], "Symbol string, MarketCap double")
    # Made-up responses for this test.
    landed = spark.createDataFrame([("BIG", "OVERVIEW", "{}"), ("SMALL", "OVERVIEW", '{"Symbol": "SMALL", "Name": "Small"}')],
                                   "ticker string, endpoint string, body string").selectExpr(
        "ticker", "endpoint", "timestamp_ntz'2026-01-02 03:04:05' fetched_at", "body")
    rows = extract.fetch_backlog(listed, landed, wait=10).orderBy("Position").collect()
    assert [(r.Position, r.Symbol, r.Endpoint, r.State, r.StartSecond) for r in rows] == [
        (1, "BIG", "OVERVIEW", "failed", 0), (2, "BIG", "TIME_SERIES_DAILY", "never", 10),
        (3, "BIG", "INCOME_STATEMENT", "never", 20), (4, "BIG", "BALANCE_SHEET", "never", 30),
        (5, "SMALL", "TIME_SERIES_DAILY", "never", 40), (6, "SMALL", "INCOME_STATEMENT", "never", 50),
        (7, "SMALL", "BALANCE_SHEET", "never", 60)]


def test_derived_valuations_are_appended_once(spark, sf0001, scratch):
    wh = W.Warehouse(spark, os.path.join(scratch, "wh"))
    W.create_star_schema(wh)
    for table in ("company_dim", "daily_stock", "financial_facts", "valuation_facts"):
        wh.append(table, read_table(spark, sf0001, table))
    before = wh.read("valuation_facts").count()
    added = W.run_derived_valuations(wh)
    assert added == jobs.derive_valuations(spark, sf0001).count() > 0
    assert wh.read("valuation_facts").count() == before + added
    assert W.run_derived_valuations(wh) == 0
