"""The physical plans keep the shapes the jobs are designed for."""

import os
import re

import pytest

from stockyard import jobs
from stockyard.operators import indicators
from stockyard.plans import reports
from stockyard.plans import warehouse as W
from stockyard.tables import maximum, read_table, table_path

READ_ONLY = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "stockyard.jobs"
             and n not in ("streaming_payload_ingest", "streaming_quote_load", "payloads_schema")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_reports_use_take_ordered(spark, sf0001):
    for name in ("market_cap_ranking", "top_revenue", "price_history"):
        assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf0001)), name


def test_first_n_uses_a_map_side_group_limit(spark, sf0001):
    plan = _plan(jobs.first_n_per_ticker(spark, sf0001, 2))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sector_breakdown(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    daily = [s for s in schemas if "market_cap" in s]
    assert daily and all(set(re.findall(r"(\w+):", s)) <= {"date_key", "company_key", "market_cap"} for s in daily)


def test_distinct_count_is_two_level(spark, sf0001):
    plan = _plan(jobs.sector_breakdown(spark, sf0001))
    assert "partial_count(distinct" in plan or plan.count("HashAggregate") >= 4


def test_latest_day_prunes_partitions_of_a_partitioned_fact(spark, scratch, sf0001):
    wh = W.Warehouse(spark, os.path.join(scratch, "wh"), partition_daily=True)
    W.create_star_schema(wh)
    wh.append("daily_stock", read_table(spark, sf0001, "daily_stock"))
    plan = _plan(reports.latest_prices(wh.read("daily_stock")))
    assert re.search(r"PartitionFilters: \[[^\]]*date_key", plan)


def test_indicator_windows_share_one_exchange(spark, sf0001):
    plan = _plan(indicators.backfill_indicators(read_table(spark, sf0001, "daily_stock")))
    assert plan.count("Exchange hashpartitioning(company_key") == 1


def test_largest_keys_come_from_parquet_footers(spark, sf0001):
    for table, column in (("daily_stock", "date_key"), ("company_dim", "company_key")):
        found = maximum(spark, table_path(sf0001, table), column)
        assert f"PushedAggregation: [MAX({column})]" in _plan(found)
        assert found.first()[0] == read_table(spark, sf0001, table).agg({column: "max"}).first()[0]
