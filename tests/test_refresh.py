import datetime
import os

import pytest

from stockyard import schemas
from stockyard.plans import refresh
from stockyard.plans import warehouse as W

STAGED = ("source_file string, line_no bigint, ticker string, company_name string, sector string, industry string, "
          "ceo string, founded string, headquarters string, employees string, market_cap_tier string")
DAY = datetime.date(2025, 1, 1)


def company(key, ticker, name, ceo="Ann", employees=10, current=True):
    return (key, ticker, name, "Tech", "Chips", ceo, 1990, "Oslo", employees, "Mid Cap", "about", DAY,
            None if current else DAY, current)


@pytest.fixture()
def wh(spark, scratch):
    wh = W.Warehouse(spark, os.path.join(scratch, "refresh"))
    W.create_star_schema(wh)
    wh.append("company_dim", spark.createDataFrame(
        [company(1, "AAA", "Alpha"), company(2, "BBB", "Beta"), company(3, "BBB", "Beta"), company(4, "CCC", "Gamma"),
         company(5, "DDD", "Delta", current=False)], schemas.COMPANY_DIM))
    # A price row whose company is gone from the dimension: its key must not be given to a new company.
    wh.append("daily_stock", spark.createDataFrame([(1, 20260102, 6)], "stock_fact_key bigint, date_key int, company_key bigint"))
    return wh


def test_refresh_inserts_new_and_versions_changed_companies(spark, wh):
    lines = spark.createDataFrame([
        ("f", 2, "AAA", "AAA", "Unknown", "", None, "Unknown", "USA", "0", "Mid Cap"),  # placeholders only
        ("f", 3, "BBB", "Beta Two", "Tech", "Chips", "Unknown", "2001", "USA", "25", "Mid Cap"),
        ("f", 4, "BBB", "Beta Three", "Tech", "Chips", "Unknown", "2001", "USA", "30", "Mid Cap"),  # later line
        ("f", 5, "CCC", "x" * 101, "Tech", "Chips", "Bob", "2001", "USA", "30", "Mid Cap"),  # too long
        ("f", 6, "DDD", "Delta", "Tech", "Chips", "Unknown", "Unknown", "USA", "many", "Mid Cap"),  # no current row
        ("f", 7, None, "Nobody", "Tech", "Chips", "Unknown", "Unknown", "USA", "1", "Mid Cap")], STAGED)
    rows = {r.company_key: r for r in refresh.run_company_refresh(wh, lines, "2026-01-08").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7, 8]
    assert rows[1].is_current and rows[4].is_current
    assert [(rows[k].is_current, str(rows[k].expiry_date)) for k in (2, 3)] == [(False, "2026-01-08")] * 2
    beta, delta = rows[7], rows[8]
    assert (beta.company_name, beta.ceo, beta.founded, beta.headquarters, beta.employees, beta.description) == \
        ("Beta Two", "Ann", 1990, "Oslo", 25, "about")
    assert (delta.ticker, delta.ceo, delta.founded, delta.headquarters, delta.employees, delta.description) == \
        ("DDD", "Unknown", None, "USA", 0, None)
    assert {(r.line_no, r.reason) for r in wh.read("company_rejects").collect()} == {(5, "too_long"), (7, "ticker")}
    again = refresh.run_company_refresh(wh, lines, "2026-01-09")
    assert again.count() == 7 and wh.read("company_rejects").count() == 2


def test_feed_refresh_reports_what_each_ticker_gained(spark, wh):
    at = datetime.datetime(2026, 1, 5, 8)
    prices = "timestamp,open,high,low,close,volume\n2026-01-05,10,12,9,11,100\n2026-01-02,10,10,10,10,50\n"
    overview = '{"Symbol": "NEW", "Name": "New Co", "Sector": "Tech", "MarketCapitalization": "5000", "PERatio": "7.5"}'
    income = '{"quarterlyReports": [{"fiscalDateEnding": "2025-09-30", "totalRevenue": "70"}, ' \
             '{"fiscalDateEnding": "2025-06-30", "totalRevenue": "30"}]}'
    feed = spark.createDataFrame(
        [("NEW", "TIME_SERIES_DAILY", at, prices), ("NEW", "TIME_SERIES_DAILY", at, prices), ("NEW", "OVERVIEW", at, overview),
         ("AAA", "INCOME_STATEMENT", at, income), ("ZZZ", "TIME_SERIES_DAILY", at, prices)],
        "ticker string, endpoint string, fetched_at timestamp, body string")
    rows = {r.Ticker: r[1:] for r in refresh.run_feed_refresh(wh, feed, "2026-01-05").collect()}
    assert {t: tuple(map(str, r)) for t, r in rows.items()} == {
        "NEW": ("True", "2", "0", "1", "11.00", "None"), "AAA": ("False", "0", "2", "0", "None", "100.00")}
    assert wh.read("stock_rejects").count() == 2
    assert refresh.run_feed_refresh(wh, feed, "2026-01-05").count() == 0
    assert wh.read("stock_rejects").count() == 2
