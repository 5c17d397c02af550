import datetime
import json

import pytest

from stockyard.sources import payloads as P
from stockyard.tables import read_table
from tests import payload_model as M
from tests.oracle import assert_same_multiset

T0 = datetime.datetime(2026, 1, 3, 10, 0, 0)

# Made-up feed responses for the test, including malformed ones on purpose.
EDGE_ROWS = [
    ("AAA", "TIME_SERIES_DAILY", T0, "timestamp,open,high,low,close,volume\r\n2026-01-02,10,11,9,10.5,100\r\n"
                                     "2026-01-01,1,2,3\r\n2025-12-31, 12.5abc ,13,12,0,\n\n2025-12-30,0,1,0,1,7"),
    ("AAA", "TIME_SERIES_DAILY", T0, "timestamp,open,high,low,close,volume\n2026-01-02,None,null,-,,1e999"),
    ("BBB", "TIME_SERIES_DAILY", T0, '{"Error Message": "bad call"}'),
    ("BBB", "TIME_SERIES_DAILY", T0, "timestamp,open,high,low,close\n2026-01-02,1,2"),
    ("CCC", "OVERVIEW", T0, "{}"),
    ("CCC", "OVERVIEW", T0, "   "),
    ("DDD", "OVERVIEW", T0, json.dumps({"Sector": "Energy"})),
    ("EEE", "OVERVIEW", T0, json.dumps({"Information": "rate limit"})),
    ("FFF", "OVERVIEW", T0, json.dumps({"Name": "", "MarketCapitalization": "12.9", "FullTimeEmployees": "None"})),
    ("GGG", "OVERVIEW", T0, "not json at all"),
    ("HHH", "INCOME_STATEMENT", T0, json.dumps({"quarterlyReports": [
        {"fiscalDateEnding": f"2025-0{i}-30", "totalRevenue": str(i * 100), "netIncome": "None"} if i != 2
        else {"totalRevenue": "5"} for i in range(1, 7)]})),
    ("HHH", "BALANCE_SHEET", T0, json.dumps({"quarterlyReports": [
        {"fiscalDateEnding": "2025-01-30", "totalAssets": "10", "shortLongTermDebtTotal": "None",
         "shortTermDebt": "3", "longTermDebt": "4", "cashAndCashEquivalentsAtCarryingValue": "0",
         "cashAndShortTermInvestments": "9"}]})),
    ("III", "BALANCE_SHEET", T0, json.dumps({"quarterlyReports": [{"totalAssets": "1"}]})),
    ("JJJ", "INCOME_STATEMENT", T0, json.dumps({"annualReports": []})),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "ticker string, endpoint string, fetched_at timestamp, body string")


def _sources(spark, request, edge):
    name = request.param
    if name == "edge":
        return edge
    root = request.getfixturevalue("odd" if name == "odd" else "sf001")
    return read_table(spark, root, "feed_payloads")


@pytest.fixture(params=["edge", "sf0.01", "odd"])
def feed(spark, request, edge):
    return _sources(spark, request, edge)


def _rows(df):
    return [tuple(r) for r in df.select("ticker", "endpoint", "fetched_at", "body").collect()]


@pytest.mark.parametrize("days", [1, 3, None])
def test_daily_quotes_match_model(feed, days):
    expected = [q for t, e, _, b in _rows(feed) if e == "TIME_SERIES_DAILY" for q in M.daily(t, b, days)]
    assert_same_multiset(P.ingest_daily_quotes(feed, days).collect(), expected)


def test_overviews_match_model(feed):
    expected = [o for t, e, _, b in _rows(feed) if e == "OVERVIEW" for o in [M.overview(t, b)] if o is not None]
    assert_same_multiset(P.ingest_company_overviews(feed).collect(), expected)


def test_income_statements_match_model(feed):
    expected = [r for t, e, _, b in _rows(feed) if e == "INCOME_STATEMENT" for r in M.income(t, b)]
    assert_same_multiset(P.ingest_income_statements(feed).collect(), expected)


def test_balance_sheets_match_model(feed):
    expected = [r for t, e, _, b in _rows(feed) if e == "BALANCE_SHEET" for r in M.balance(t, b)]
    assert_same_multiset(P.ingest_balance_sheets(feed).collect(), expected)


def test_rejected_payloads_match_model(feed):
    expected = [(t, e, f, r) for t, e, f, b in _rows(feed)
                if e in ("TIME_SERIES_DAILY", "OVERVIEW", "INCOME_STATEMENT", "BALANCE_SHEET")
                for r in [M.rejected_reason(e, b)] if r is not None]
    assert_same_multiset(P.rejected_payloads(feed).collect(), expected)


def test_edge_cases_by_hand(edge):
    quotes = P.ingest_daily_quotes(edge, None).filter("Ticker = 'AAA'").collect()
    assert [q.Date for q in quotes] == ["2026-01-02", "2025-12-31", "2025-12-30", "2026-01-02"]
    assert quotes[1].OpenPrice == 12.5 and quotes[1].Volume == 0 and quotes[1].DailyReturn == -1.0
    assert quotes[2].DailyReturn == 0.0 and quotes[3].Volume == 1
    ov = {r.Ticker: r for r in P.ingest_company_overviews(edge).collect()}
    assert set(ov) == {"DDD", "FFF"}
    assert ov["DDD"].Name == "DDD" and ov["FFF"].Name == "FFF" and ov["FFF"].MarketCap == 12
    income = P.ingest_income_statements(edge).filter("Ticker = 'HHH'").collect()
    assert [r.Revenue for r in income] == [100.0, 300.0, 400.0, 500.0]
    bal = P.ingest_balance_sheets(edge).filter("Ticker = 'HHH'").first()
    assert bal.TotalDebt == 7.0 and bal.Cash == 9.0
    reasons = {(r.ticker, r.reason) for r in P.rejected_payloads(edge).collect()}
    assert reasons == {("BBB", "error"), ("BBB", "no_rows"), ("CCC", "empty_object"), ("CCC", "empty"),
                       ("EEE", "error"), ("GGG", "no_rows"), ("III", "no_rows"), ("JJJ", "error")}


def test_merge_keeps_income_rows_and_first_balance(spark):
    rows = [
        ("A", "INCOME_STATEMENT", T0, json.dumps({"quarterlyReports": [
            {"fiscalDateEnding": "2025-03-31", "totalRevenue": "10"},
            {"fiscalDateEnding": "2025-06-30", "totalRevenue": "20"}]})),
        ("A", "BALANCE_SHEET", T0 + datetime.timedelta(hours=1), json.dumps({"quarterlyReports": [
            {"fiscalDateEnding": "2025-03-31", "totalAssets": "2"}]})),
        ("A", "BALANCE_SHEET", T0, json.dumps({"quarterlyReports": [
            {"fiscalDateEnding": "2025-03-31", "totalAssets": "1"},
            {"fiscalDateEnding": "2025-03-31", "totalAssets": "5"},
            {"fiscalDateEnding": "2025-12-31", "totalAssets": "9"}]})),
    ]
    df = spark.createDataFrame(rows, "ticker string, endpoint string, fetched_at timestamp, body string")
    merged = {r.FiscalDate: r for r in P.merge_statements(df).collect()}
    assert set(merged) == {"2025-03-31", "2025-06-30"}
    assert merged["2025-03-31"].TotalAssets == 1.0 and merged["2025-03-31"].Matched
    assert merged["2025-06-30"].TotalAssets == 0.0 and not merged["2025-06-30"].Matched


def test_first_n_per_ticker_follows_landing_order(spark):
    later = T0 + datetime.timedelta(days=1)
    body1 = "timestamp,open,high,low,close,volume\n2026-01-02,1,1,1,1,1\n2026-01-01,2,2,2,2,2"
    body2 = "timestamp,open,high,low,close,volume\n2026-01-05,3,3,3,3,3"
    rows = [("A", "TIME_SERIES_DAILY", later, body2), ("A", "TIME_SERIES_DAILY", T0, body1),
            ("A", "TIME_SERIES_DAILY", T0, body1)]
    df = spark.createDataFrame(rows, "ticker string, endpoint string, fetched_at timestamp, body string")
    got = [(r.Position, r.Date) for r in P.first_n_per_ticker(df, 5).orderBy("Position").collect()]
    assert got == [(1, "2026-01-02"), (2, "2026-01-01"), (3, "2026-01-05")]
    assert [(r.Position, r.Date) for r in P.first_n_per_ticker(df, None).orderBy("Position").collect()] == got
    assert P.first_n_per_ticker(df, 1).count() == 1
