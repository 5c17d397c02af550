import datetime
import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import loads
from stockyard.plans import warehouse as W
from stockyard.tables import read_table


@pytest.fixture()
def wh(spark, scratch):
    return W.Warehouse(spark, os.path.join(scratch, "wh"))


def _copy_star(spark, wh, tables_dir):
    W.create_star_schema(wh)
    for table in ("company_dim", "daily_stock", "financial_facts", "valuation_facts"):
        wh.append(table, read_table(spark, tables_dir, table))


def test_create_star_schema_is_idempotent(wh):
    created = W.create_star_schema(wh)
    assert "daily_stock" in created and "date_dim" in created
    assert W.create_star_schema(wh) == []
    assert wh.read("company_dim").count() == 0


def test_date_dimension_rules(spark):
    dd = W.build_date_dimension(spark, 2020, 2026)
    assert dd.count() == 2557
    row = dd.filter("date_key = 20251230").first()
    assert (row.quarter, row.month_name, row.week, row.day_of_week, row.fiscal_year, row.fiscal_quarter) == \
        (4, "December", 52, "Tuesday", 2026, 1)
    assert dd.filter("date_key = 20241231").first().week == 53


def test_calendar_and_seeds_insert_only_absent_rows(wh):
    W.create_star_schema(wh)
    assert W.load_date_dimension(wh, 2024, 2025) == 731
    assert W.load_date_dimension(wh, 2024, 2026) == 365
    first = W.seed_dimensions(wh)
    assert first == {"sector_dim": 4, "exchange_dim": 2, "company_dim": 10}
    assert W.seed_dimensions(wh) == {"sector_dim": 0, "exchange_dim": 0, "company_dim": 0}
    keys = [r.company_key for r in wh.read("company_dim").collect()]
    assert sorted(keys) == list(range(1, 11))


def test_fact_load_twice_adds_nothing(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    staged = read_table(spark, sf001, "staged_quotes")
    before = wh.read("daily_stock").count()
    counts = {r.status: r.rows for r in W.run_fact_load(wh, staged, loads.QUOTES).collect()}
    after = wh.read("daily_stock").count()
    assert after - before == counts["loaded"]
    assert sum(counts.values()) == staged.count()
    again = {r.status: r.rows for r in W.run_fact_load(wh, staged, loads.QUOTES).collect()}
    assert "loaded" not in again and wh.read("daily_stock").count() == after
    keys = wh.read("daily_stock").groupBy("stock_fact_key").count().filter("count > 1").count()
    assert keys == 0
    rejects = wh.read("stock_rejects").count()
    assert rejects == sum(v for k, v in counts.items() if k not in ("loaded", "duplicate"))


def test_company_load_and_scd2_update(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    staged = read_table(spark, sf001, "staged_companies")
    n = W.run_company_load(wh, staged, "2026-01-05")["loaded"]
    assert n > 0 and W.run_company_load(wh, staged, "2026-01-05")["loaded"] == 0
    W.run_scd2_update(wh, read_table(spark, sf001, "company_changes"), "2026-01-08")
    dim = wh.read("company_dim")
    assert dim.groupBy("company_key").count().filter("count > 1").count() == 0
    changed = dim.filter(F.col("effective_date") == F.lit(datetime.date(2026, 1, 8))).select("ticker")
    per_ticker = dim.join(changed, "ticker").filter("is_current").groupBy("ticker").count()
    assert per_ticker.filter("count != 1").count() == 0


def test_purge_keeps_schemas_and_other_dimensions(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    W.seed_dimensions(wh)
    emptied = W.purge_warehouse(wh)
    assert emptied[:3] == ["daily_stock", "financial_facts", "valuation_facts"]
    for t in W.PURGED:
        assert wh.read(t).count() == 0
    assert wh.read("exchange_dim").count() == 2


def test_run_etl_twice_is_idempotent(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    t = {n: read_table(spark, sf001, n) for n in ("staged_companies", "staged_quotes", "staged_financials")}
    out = W.run_etl(wh, t["staged_companies"], t["staged_quotes"], t["staged_financials"], "2026-01-05")
    ranking = out["market_cap_ranking"].collect()
    assert 0 < len(ranking) <= 50
    sizes = {x: wh.read(x).count() for x in ("company_dim", "daily_stock", "financial_facts", "date_dim")}
    W.run_etl(wh, t["staged_companies"], t["staged_quotes"], t["staged_financials"], "2026-01-05")
    assert sizes == {x: wh.read(x).count() for x in sizes}


def test_partitioned_daily_fact_reads_back(spark, scratch, sf001):
    wh = W.Warehouse(spark, os.path.join(scratch, "pwh"), partition_daily=True)
    _copy_star(spark, wh, sf001)
    assert wh.read("daily_stock").count() == read_table(spark, sf001, "daily_stock").count()
    assert wh.read("daily_stock").columns[:3] == ["stock_fact_key", "date_key", "company_key"]


def test_backfill_and_dedupe_write_new_versions(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    first = wh.location("daily_stock")
    W.run_backfill_indicators(wh)
    assert wh.location("daily_stock") != first
    filled = wh.read("daily_stock")
    assert filled.filter("rsi IS NOT NULL").count() > 0
    assert filled.count() == read_table(spark, sf001, "daily_stock").count()
    W.run_dedupe_daily_stock(wh)
    assert wh.read("daily_stock").count() <= filled.count()


def test_reload_after_type2_change_adds_no_facts(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    staged = read_table(spark, sf001, "staged_quotes")
    W.run_fact_load(wh, staged, loads.QUOTES)
    size = wh.read("daily_stock").count()
    W.run_scd2_update(wh, read_table(spark, sf001, "company_changes"), "2026-01-08")
    again = {r.status: r.rows for r in W.run_fact_load(wh, staged, loads.QUOTES).collect()}
    assert "loaded" not in again and wh.read("daily_stock").count() == size


def test_new_fact_keys_continue_from_the_largest(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    top = wh.read("daily_stock").agg(F.max("stock_fact_key")).first()[0]
    staged = read_table(spark, sf001, "staged_quotes")
    counts = {r.status: r.rows for r in W.run_fact_load(wh, staged, loads.QUOTES).collect()}
    keys = [r.stock_fact_key for r in wh.read("daily_stock").filter(F.col("stock_fact_key") > top).collect()]
    assert sorted(keys) == list(range(top + 1, top + 1 + counts["loaded"]))
    assert wh.largest("daily_stock", "stock_fact_key") == top + counts["loaded"]


def test_footers_give_the_latest_day_as_a_literal_filter(spark, wh, sf001):
    _copy_star(spark, wh, sf001)
    staged = read_table(spark, sf001, "staged_quotes")
    W.run_fact_load(wh, staged, loads.QUOTES)
    latest = wh.largest("daily_stock", "date_key")
    assert latest == wh.read("daily_stock").agg(F.max("date_key")).first()[0]
    from stockyard.plans import reports
    plan = reports.sector_breakdown(wh.read("daily_stock"), wh.read("company_dim"), latest_day=latest)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(date_key,{latest})" in text and "Subquery" not in text
    W.run_fact_load(wh, staged, loads.QUOTES)
    assert wh.largest("daily_stock", "date_key") == latest
    W.purge_warehouse(wh)
    assert wh.largest("daily_stock", "date_key") is None
