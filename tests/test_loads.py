import pytest

from stockyard import jobs
from stockyard.operators import history_sql
from stockyard.plans import loads_sql
from tests.oracle import assert_same_rows

CASES = [
    ("clean_numeric_columns", loads_sql.CLEAN_NUMERIC_COLUMNS_SQL),
    ("derive_date_keys", loads_sql.DERIVE_DATE_KEYS_SQL),
    ("load_daily_stock", loads_sql.LOAD_DAILY_STOCK_SQL),
    ("daily_stock_rejects", loads_sql.DAILY_STOCK_REJECTS_SQL),
    ("load_audit", loads_sql.LOAD_AUDIT_SQL),
    ("load_financials", loads_sql.LOAD_FINANCIALS_SQL),
    ("financials_rejects", loads_sql.FINANCIALS_REJECTS_SQL),
    ("assign_surrogate_keys", loads_sql.ASSIGN_SURROGATE_KEYS_SQL),
    ("company_load_rejects", loads_sql.COMPANY_LOAD_REJECTS_SQL),
    ("load_companies", loads_sql.LOAD_COMPANIES_SQL),
    ("load_valuation", loads_sql.LOAD_VALUATION_SQL),
    ("scd2_update", history_sql.SCD2_UPDATE_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, sf001, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql_on_odd_rows(spark, odd, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, statement)
