"""Table schemas of the warehouse star, as Spark DDL strings (column name and type, in order)."""

from __future__ import annotations

import re

from pyspark.sql import types as T

DATE_DIM = ("date_key int, full_date date, year int, quarter int, month int, month_name string, week int, "
            "day_of_week string, is_weekend boolean, is_holiday boolean, fiscal_year int, fiscal_quarter int")
COMPANY_DIM = ("company_key bigint, ticker string, company_name string, sector string, industry string, ceo string, "
               "founded int, headquarters string, employees int, market_cap_tier string, description string, "
               "effective_date date, expiry_date date, is_current boolean")
SECTOR_DIM = "sector_key bigint, sector_name string, sector_description string"
EXCHANGE_DIM = "exchange_key bigint, exchange_code string, exchange_name string, country string, timezone string"
METRIC_TYPE_DIM = ("metric_type_key bigint, metric_code string, metric_name string, metric_category string, "
                   "unit string")
DAILY_STOCK = ("stock_fact_key bigint, date_key int, company_key bigint, open_price decimal(12,2), "
               "high_price decimal(12,2), low_price decimal(12,2), close_price decimal(12,2), "
               "adjusted_close decimal(12,2), volume bigint, market_cap decimal(18,2), shares_outstanding bigint, "
               "daily_return decimal(8,6), moving_avg_50 decimal(12,2), moving_avg_200 decimal(12,2), "
               "rsi decimal(6,2)")
FINANCIAL_FACTS = ("financial_key bigint, date_key int, company_key bigint, revenue decimal(18,2), "
                   "gross_profit decimal(18,2), operating_income decimal(18,2), net_income decimal(18,2), "
                   "eps decimal(10,4), ebitda decimal(18,2), total_assets decimal(18,2), "
                   "total_liabilities decimal(18,2), total_equity decimal(18,2), cash_and_equivalents decimal(18,2), "
                   "total_debt decimal(18,2), operating_cash_flow decimal(18,2), capex decimal(18,2), "
                   "free_cash_flow decimal(18,2), dividends_paid decimal(18,2), rnd_expense decimal(18,2), "
                   "gross_margin decimal(8,4), operating_margin decimal(8,4), net_margin decimal(8,4), "
                   "roe decimal(8,4), roa decimal(8,4)")
VALUATION_FACTS = ("valuation_key bigint, date_key int, company_key bigint, pe_ratio decimal(10,2), "
                   "forward_pe decimal(10,2), peg_ratio decimal(10,4), price_to_sales decimal(10,2), "
                   "price_to_book decimal(10,2), ev_to_ebitda decimal(10,2), ev_to_revenue decimal(10,2), "
                   "dividend_yield decimal(8,4), beta decimal(6,4), short_ratio decimal(8,2)")
REJECTS = "source_file string, line_no bigint, ticker string, date_text string, reason string"
LOAD_LOG = "load_id string, target string, status string, rows bigint"
RECORD_REJECTS = "source_file string, line_no bigint, text string, reason string"

STAR = {
    "date_dim": DATE_DIM, "company_dim": COMPANY_DIM, "sector_dim": SECTOR_DIM, "exchange_dim": EXCHANGE_DIM,
    "metric_type_dim": METRIC_TYPE_DIM, "daily_stock": DAILY_STOCK, "financial_facts": FINANCIAL_FACTS,
    "valuation_facts": VALUATION_FACTS,
}
SERVICE = {"stock_rejects": REJECTS, "financial_rejects": REJECTS, "company_rejects": REJECTS, "load_log": LOAD_LOG,
           "record_rejects": RECORD_REJECTS}

# Dimensions before facts: the order tables are created, published and loaded in.
PUBLISH_ORDER = ("date_dim", "sector_dim", "exchange_dim", "metric_type_dim", "company_dim", "daily_stock",
                 "financial_facts", "valuation_facts")


def struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL string, without needing a session."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)]
