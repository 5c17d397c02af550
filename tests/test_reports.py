import pytest

from stockyard import jobs
from stockyard.plans import reports_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("latest_snapshot", sql.LATEST_PRICES_SQL),
    ("latest_per_company", sql.LATEST_STATEMENTS_SQL),
    ("sector_breakdown", sql.SECTOR_BREAKDOWN_SQL),
    ("market_cap_ranking", sql.MARKET_CAP_RANKING_SQL),
    ("companies_with_market_cap", sql.COMPANIES_WITH_MARKET_CAP_SQL),
    ("latest_financials", sql.LATEST_FINANCIALS_SQL),
    ("sector_analysis", sql.SECTOR_ANALYSIS_SQL),
    ("sector_performance", sql.SECTOR_PERFORMANCE_SQL),
    ("sector_list", sql.SECTOR_LIST_SQL),
    ("company_directory", sql.COMPANY_DIRECTORY_SQL),
    ("company_list", sql.COMPANY_LIST_SQL),
    ("market_cap_ranking_history", sql.MARKET_CAP_RANKING_HISTORY_SQL),
    ("yoy_revenue_growth", sql.YOY_REVENUE_GROWTH_SQL),
    ("top_revenue", sql.TOP_REVENUE_SQL),
    ("price_history", sql.PRICE_HISTORY_SQL),
    ("stale_tickers", sql.STALE_TICKERS_SQL),
    ("latest_valuations", sql.LATEST_VALUATIONS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, statement)


def test_approximate_sector_counts_within_five_percent(spark, sf001):
    exact = {r.Sector: r.Companies for r in jobs.sector_breakdown(spark, sf001).collect()}
    approx = {r.Sector: r.Companies for r in jobs.sector_breakdown_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for sector, n in exact.items():
        assert abs(approx[sector] - n) <= 0.05 * n
