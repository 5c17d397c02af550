"""Nightly and corrective jobs: equal to their SQL, and without effect the second time."""

import os

import pytest

from stockyard import jobs
from stockyard.operators.history import history_integrity
from stockyard.operators.indicators import backfill_indicators
from stockyard.plans import loads, reports_sql, trends, trends_sql, upkeep, upkeep_sql
from stockyard.plans import warehouse as W
from stockyard.tables import read_table
from tests.oracle import assert_same_multiset, assert_same_rows


def star(spark, scratch, tables_dir, *tables):
    wh = W.Warehouse(spark, os.path.join(scratch, "wh"))
    W.create_star_schema(wh)
    for table in tables:
        wh.append(table, read_table(spark, tables_dir, table))
    return wh


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", [("top_companies_index", trends_sql.TOP_COMPANIES_INDEX_SQL),
                                            ("sector_peer_comparison", reports_sql.SECTOR_PEER_COMPARISON_SQL)])
def test_reports_match_sql(spark, request, folder, name, statement):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, statement)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nightly_update_sets_only_what_new_prices_affect(spark, scratch, request, folder):
    tables = request.getfixturevalue(folder)
    wh, staged = star(spark, scratch, tables, "company_dim", "daily_stock"), read_table(spark, tables, "staged_quotes")
    wh.replace("daily_stock", backfill_indicators(wh.read("daily_stock")))
    assert_same_rows(upkeep.run_nightly_price_update(wh, staged), tables, upkeep_sql.NIGHTLY_PRICE_UPDATE_SQL)
    stored = wh.read("daily_stock")
    columns = ["stock_fact_key", *upkeep.INDICATORS]
    assert_same_multiset(stored.select(*columns).collect(), backfill_indicators(stored).select(*columns).collect())
    place, rejects = wh.location("daily_stock"), wh.read("stock_rejects").count()
    assert upkeep.run_nightly_price_update(wh, staged).isEmpty()
    assert (wh.location("daily_stock"), wh.read("stock_rejects").count()) == (place, rejects)


def test_a_usual_night_only_appends(spark, scratch, sf0001):
    wh = star(spark, scratch, sf0001, "company_dim", "daily_stock")
    place = wh.location("daily_stock")
    staged = read_table(spark, sf0001, "staged_quotes").filter("trade_date = '2026-01-05'")
    assert upkeep.run_nightly_price_update(wh, staged).filter("not IsNew").isEmpty() and wh.location("daily_stock") == place


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_quarters(spark, scratch, request, folder):
    tables = request.getfixturevalue(folder)
    wh, staged = star(spark, scratch, tables, "company_dim", "financial_facts"), read_table(spark, tables, "staged_financials")
    size = wh.read("financial_facts").count()
    restated = upkeep.run_restatement(wh, staged)
    assert_same_rows(restated, tables, upkeep_sql.RESTATE_FINANCIALS_SQL)
    stored = wh.read("financial_facts")
    assert stored.count() == size and stored.select(*restated.columns).intersectAll(restated).count() == restated.count()
    assert upkeep.run_restatement(wh, staged).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_history_is_sound(spark, scratch, request, folder):
    tables = request.getfixturevalue(folder)
    wh = star(spark, scratch, tables, "company_dim")
    repaired = upkeep.run_history_repair(wh)
    assert_same_rows(repaired, tables, upkeep_sql.REPAIR_COMPANY_HISTORY_SQL)
    assert history_integrity(repaired).isEmpty()
    assert_same_multiset(upkeep.run_history_repair(wh).collect(), repaired.collect())


def test_index_does_not_move_when_members_change(spark):
    # Made-up prices: B leaves the two largest, C enters, D appears.
    rows = [(20250102, 1, 10, 50), (20250102, 2, 10, 40), (20250102, 3, 10, 10),
            (20250103, 1, 10, 50), (20250103, 2, 10, 5), (20250103, 3, 99, 45), (20250106, 3, 99, 45), (20250106, 4, 7, 90)]
    prices = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "stock_fact_key bigint, date_key int, company_key bigint, close_price int, market_cap int")
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "company_key bigint, ticker string")
    got = [tuple(r) for r in trends.top_companies_index(prices, dim, 2).orderBy("date_key").collect()]
    assert got == [(20250102, 2, 0, 0, 1000), (20250103, 2, 2, 0, 1000), (20250106, 2, 1, 0, 1000)]


def test_volume_beyond_64_bits_is_rejected(spark, sf0001):
    # A made-up volume of 20 digits.
    ticker = read_table(spark, sf0001, "company_dim").filter("is_current").first().ticker
    row = ("f", 2, ticker, "2026-01-05", "1", "1", "1", "1", "9" * 20, "5", "0")
    staged = spark.createDataFrame([row], "source_file string, line_no bigint, ticker string, trade_date string, open_price string, "
                                   "high_price string, low_price string, close_price string, volume string, market_cap string, daily_return string")
    found = loads.classify_lines(staged, read_table(spark, sf0001, "company_dim"), loads.QUOTES).first()
    assert found.reason == "overflow"
    assert loads.clean_numeric_columns(staged).first().volume == 0
