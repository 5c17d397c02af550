import pytest

from stockyard import jobs
from stockyard.operators import history_sql, indicators_sql
from stockyard.plans import checks_sql
from tests.oracle import assert_same_rows

CASES = [
    ("daily_return_check", checks_sql.DAILY_RETURN_CHECK_SQL),
    ("financial_ratio_check", checks_sql.FINANCIAL_RATIO_CHECK_SQL),
    ("fact_orphans", checks_sql.FACT_ORPHANS_SQL),
    ("dedupe_daily_stock_by_ticker", checks_sql.DEDUPE_DAILY_STOCK_BY_TICKER_SQL),
    ("moving_averages", indicators_sql.MOVING_AVERAGES_SQL),
    ("rsi", indicators_sql.RSI_SQL),
    ("backfill_price_indicators", indicators_sql.BACKFILL_PRICE_INDICATORS_SQL),
    ("company_as_of", history_sql.COMPANY_AS_OF_SQL),
    ("scd2_integrity_check", history_sql.SCD2_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, statement)
