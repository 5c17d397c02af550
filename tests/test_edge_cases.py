import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockyard.functions.dates import date_key_from_text, valid_date_key_from_text
from stockyard.functions.numeric import lenient_double, lenient_long
from stockyard.operators.history import apply_scd2_changes, history_integrity
from stockyard.plans import loads, reports

DIM_DDL = ("company_key bigint, ticker string, company_name string, sector string, industry string, ceo string, "
           "founded int, headquarters string, employees int, market_cap_tier string, description string, "
           "effective_date date, expiry_date date, is_current boolean")
D0 = datetime.date(2025, 1, 1)


def _dim(spark, rows):
    full = [(k, t, n, s, "ind", "ceo", None, "hq", 1, "Small Cap", None, eff, exp, cur)
            for k, t, n, s, eff, exp, cur in rows]
    return spark.createDataFrame(full, DIM_DDL)


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(v,) for v in ["None", "null", "-", "", "abc", "12abc", "12.9", "1e999", " 7",
                                                "-3.5e2x", None]], "v string")
    got = [(r.d, r.n) for r in df.select(lenient_double("v").alias("d"), lenient_long("v").alias("n")).collect()]
    assert got == [(0.0, 0), (0.0, 0), (0.0, 0), (0.0, 0), (0.0, 0), (12.0, 12), (12.9, 12), (0.0, 1), (7.0, 7),
                   (-350.0, -3), (0.0, 0)]


def test_date_keys(spark):
    df = spark.createDataFrame([(v,) for v in ["2025-2-3", "2025/02/03", "2025-02-30", "2026", "",
                                                "2026-01-02T00:00:00", "2024-02-29", "2023-02-29", "1994-12-31"]],
                               "v string")
    rows = df.select(date_key_from_text("v").alias("k"), valid_date_key_from_text("v").alias("ok")).collect()
    assert [r.k for r in rows] == [20250203, None, 20250230, None, None, 20260102, 20240229, 20230229, 19941231]
    assert [r.ok for r in rows] == [20250203, None, None, None, None, 20260102, 20240229, None, None]


def _stock(spark, rows):
    return spark.createDataFrame(
        [(i + 1, d, k, Decimal(cap)) for i, (d, k, cap) in enumerate(rows)],
        "stock_fact_key bigint, date_key int, company_key bigint, market_cap decimal(18,2)").withColumns(
        {"close_price": F.lit(1).cast("decimal(12,2)"), "volume": F.lit(1).cast("bigint")})


def test_ranking_ties_share_rank_and_leave_gaps(spark):
    dim = _dim(spark, [(1, "A", "a", "S", D0, None, True), (2, "B", "b", "S", D0, None, True),
                       (3, "C", "c", "S", D0, None, True)])
    stock = _stock(spark, [(20260102, 1, "9"), (20260102, 2, "9"), (20260102, 3, "5"), (20260101, 3, "99")])
    ranks = [(r.Ticker, r.Rank) for r in reports.market_cap_ranking(stock, dim).collect()]
    assert ranks == [("A", 1), ("B", 1), ("C", 3)]
    hist = [(r.FullDate, r.Ticker, r.Ranking) for r in reports.market_cap_ranking_history(stock, dim).collect()]
    assert hist == [(datetime.date(2026, 1, 2), "A", 1), (datetime.date(2026, 1, 2), "B", 1),
                    (datetime.date(2026, 1, 2), "C", 3), (datetime.date(2026, 1, 1), "C", 1)]


FIN_DDL = ("financial_key bigint, date_key int, company_key bigint, revenue decimal(18,2), net_income decimal(18,2), "
           "gross_margin decimal(8,4), net_margin decimal(8,4), roe decimal(8,4), roa decimal(8,4)")


def test_latest_quarter_table_wide_versus_per_company(spark):
    dim = _dim(spark, [(1, "A", "a", "S", D0, None, True), (2, "B", "b", "T", D0, None, True)])
    one = Decimal("1")
    fin = spark.createDataFrame([(1, 20250930, 1, Decimal("10"), one, one, one, one, one),
                                 (2, 20250630, 2, Decimal("20"), one, one, one, one, one)], FIN_DDL)
    assert [r.Ticker for r in reports.top_revenue(fin, dim).collect()] == ["A"]
    assert [r.Ticker for r in reports.latest_financials(fin, dim).collect()] == ["B", "A"]
    stock = _stock(spark, [(20260102, 1, "5"), (20260102, 2, "5")])
    no_fin_for_t = fin.filter("company_key = 1")
    rows = {r.Sector: r for r in reports.sector_analysis(stock, no_fin_for_t, dim).collect()}
    assert rows["T"].Companies == 1 and rows["T"].AvgRevenueB is None
    assert rows["S"].AvgRevenueB == 10 / 1e9


def test_growth_against_previous_year_present(spark):
    dim = _dim(spark, [(1, "A", "a", "S", D0, None, True), (2, "Z", "z", "S", D0, None, True)])
    one = Decimal("1")
    fin = spark.createDataFrame([(1, 20210331, 1, Decimal("100"), one, one, one, one, one),
                                 (2, 20230331, 1, Decimal("150"), one, one, one, one, one),
                                 (3, 20220331, 2, Decimal("0"), one, one, one, one, one),
                                 (4, 20230331, 2, Decimal("5"), one, one, one, one, one)], FIN_DDL)
    got = {(r.Ticker, r.Year): r.YoYGrowthPct for r in reports.yoy_revenue_growth(fin, dim).collect()}
    assert got == {("A", 2023): 50.0, ("Z", 2023): None}


def test_display_formats(spark):
    df = spark.createDataFrame([(0.25, 1.26, 0.5, "x" * 29)], "n double, b double, p double, name string")
    r = reports.format_report(df, numbers=("n",), billions=("b",), percents=("p",), percent_scale=100,
                              cut={"name": 28}).first()
    assert (r.nText, r.bText, r.pText) == ("0.2", "$1.3B", "50.0%")
    assert r.nameText == "x" * 28 + ".."


def test_scd2_same_day_changes_give_one_current_row(spark):
    dim = _dim(spark, [(1, "A", "old", "S", D0, None, True), (2, "B", "b", "S", D0, None, True)])
    t = datetime.datetime(2026, 1, 8, 9)
    changes = spark.createDataFrame(
        [(1, "A", "CEO", "first", t), (2, "A", "ceo", "second", t + datetime.timedelta(hours=1)),
         (3, "A", "CompanyName", "new", t), (4, "NOPE", "CEO", "x", t), (5, "B", "Sector", "S", t),
         (6, "A", "Employees", "12.5", t), (7, "A", "Founded", "1900", t)],
        "change_id bigint, ticker string, field string, new_value string, requested_at timestamp")
    new = apply_scd2_changes(dim, changes, "2026-01-08")
    rows = {r.company_key: r for r in new.collect()}
    assert len(rows) == 3
    assert rows[3].ticker == "A" and rows[3].ceo == "second" and rows[3].company_name == "new"
    assert rows[3].employees == 1 and rows[3].is_current and rows[3].effective_date == datetime.date(2026, 1, 8)
    assert not rows[1].is_current and rows[1].expiry_date == datetime.date(2026, 1, 8)
    assert rows[2].is_current and rows[2].expiry_date is None
    assert history_integrity(new).count() == 0
    again = apply_scd2_changes(new, changes, "2026-01-08")
    assert again.filter("is_current AND ticker = 'A'").count() == 1


def test_history_integrity_counts_overlaps_without_pairs(spark):
    d = datetime.date
    dim = _dim(spark, [(1, "A", "a", "S", d(2025, 1, 1), d(2025, 6, 1), False),
                       (2, "A", "a", "S", d(2025, 3, 1), d(2025, 4, 1), False),
                       (3, "A", "a", "S", d(2025, 5, 1), None, True),
                       (4, "A", "a", "S", d(2025, 7, 1), d(2025, 7, 1), False),
                       (5, "B", "b", "S", d(2025, 1, 1), d(2025, 2, 1), False),
                       (6, "B", "b", "S", d(2025, 2, 1), None, True),
                       (7, "C", "c", "S", d(2025, 1, 1), None, True), (8, "C", "c", "S", d(2025, 1, 1), None, True)])
    got = {r.ticker: (r.current_rows, r.overlaps) for r in history_integrity(dim).collect()}
    assert got == {"A": (1, 2), "C": (2, 1)}


def test_unknown_ticker_is_reported_before_bad_date(spark):
    dim = _dim(spark, [(1, "A", "a", "S", D0, None, True)])
    staged = spark.createDataFrame(
        [("f.csv", 2, "ZZZ", "2025/01/01", "1", "1", "1", "1", "1", "1", "0"),
         ("f.csv", 3, "A", "2025-02-30", "1", "1", "1", "1", "1", "1", "0"),
         ("f.csv", 4, "A", "2025-01-02", "1e20", "1", "1", "1", "1", "1", "0"),
         ("f.csv", 5, "A", "2025-01-02", "1", "1", "1", "1", "1", "1", "0"),
         ("f.csv", 6, "A", "2025-1-2", "2", "1", "1", "1", "1", "1", "0")],
        "source_file string, line_no bigint, ticker string, trade_date string, open_price string, "
        "high_price string, low_price string, close_price string, volume string, market_cap string, "
        "daily_return string")
    reasons = {r.line_no: r.reason for r in loads.rejects(staged, dim, loads.QUOTES).collect()}
    assert reasons == {2: "unknown_ticker", 3: "bad_date", 4: "overflow"}
    fact = spark.createDataFrame([], "stock_fact_key bigint, date_key int, company_key bigint")
    loaded = loads.load_fact(staged, dim, fact, loads.QUOTES).collect()
    assert [(r.stock_fact_key, r.open_price) for r in loaded] == [(1, Decimal("1.00"))]
    audit = {r.status: r.rows for r in loads.load_audit(staged, dim, fact, loads.QUOTES).collect()}
    assert audit == {"unknown_ticker": 1, "bad_date": 1, "overflow": 1, "loaded": 1, "duplicate": 1}


def test_company_load_first_line_wins_and_unknown_values(spark):
    dim = _dim(spark, [(5, "OLD", "o", "S", D0, None, True)])
    staged = spark.createDataFrame(
        [("c.csv", 2, "NEW", "First", "S", "I", "Unknown", "Unknown", "HQ", "Unknown", "Small Cap"),
         ("c.csv", 3, "NEW", "Second", "S", "I", "x", "1999", "HQ", "10", "Small Cap"),
         ("c.csv", 4, "OLD", "Again", "S", "I", "x", "1999", "HQ", "10", "Small Cap"),
         ("c.csv", 5, "TOOLONGTICKER", "T", "S", "I", "x", "", "HQ", "", "Small Cap"),
         ("c.csv", 6, "LONG", "n" * 101, "S", "I", "x", "", "HQ", "", "Small Cap")],
        "source_file string, line_no bigint, ticker string, company_name string, sector string, industry string, "
        "ceo string, founded string, headquarters string, employees string, market_cap_tier string")
    rows = loads.load_companies(staged, dim, "2026-01-05").collect()
    assert [(r.ticker, r.company_name, r.founded, r.employees, r.company_key) for r in rows] == \
        [("NEW", "First", None, 0, 6)]
    rejects = {r.line_no: r.reason for r in loads.company_load_rejects(staged, dim).collect()}
    assert rejects == {5: "ticker", 6: "too_long"}
    keys = [(r.ticker, r.company_key) for r in loads.assign_surrogate_keys(staged, dim).orderBy("company_key").collect()]
    assert keys == [("NEW", 6), ("TOOLONGTICKER", 7), ("LONG", 8)]


def test_cluster_profile_sizes_partitions_for_aqe():
    from stockyard.session import cluster_conf
    conf = cluster_conf(4000)
    assert conf["spark.sql.shuffle.partitions"] == "16000"
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "2000"
