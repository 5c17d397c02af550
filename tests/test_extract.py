import datetime
import json
import os

import pytest
from pyspark.sql import Observation

from stockyard import jobs
from stockyard.plans import extract
from stockyard.sources import universe
from stockyard.sources import payloads as P
from stockyard.sources import universe_sql as usql
from stockyard.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,statement", [("scan_universe", usql.SCAN_UNIVERSE_SQL),
                                            ("rank_universe", usql.RANK_UNIVERSE_SQL),
                                            ("select_universe", usql.SELECT_UNIVERSE_SQL)])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_universe_matches_sql(spark, request, name, statement, where):
    root = request.getfixturevalue("odd" if where == "odd" else "sf001")
    assert_same_rows(getattr(jobs, name)(spark, root), root, statement)


def test_universe_by_column_name(spark):
    listing = spark.createDataFrame([("x", "B", 5.0), ("y", "", 9.0), ("z", "A", None), ("w", "A", None)],
                                    "Name string, Symbol string, `Market Cap` double")
    ranked = universe.rank_universe(universe.scan_universe(listing)).collect()
    assert [(r.Rank, r.Symbol, r.MarketCap) for r in ranked] == [(1, "B", 5), (2, "A", 0), (3, "A", 0)]
    no_cap = universe.scan_universe(listing.drop("Market Cap")).collect()
    assert {r.MarketCap for r in no_cap} == {0.0}
    with pytest.raises(ValueError):
        universe.scan_universe(listing.drop("Symbol"))


def test_select_universe_top_n_and_single_ticker(spark, sf001):
    u = universe.scan_universe(read_table(spark, sf001, "ticker_universe"))
    full = universe.rank_universe(u).collect()
    top = universe.select_universe(u, n=5).collect()
    assert [(r.Rank, r.Symbol) for r in top] == [(r.Rank, r.Symbol) for r in full[:5]]
    one = universe.select_universe(u, ticker="NOT-LISTED").collect()
    assert [(r.Rank, r.Symbol) for r in one] == [(1, "NOT-LISTED")]
    assert universe.select_universe(u, n=0).count() == len(full)


def test_extract_honours_feed_choice(spark, sf001):
    t_univ = universe.scan_universe(read_table(spark, sf001, "ticker_universe"))
    feed = read_table(spark, sf001, "feed_payloads")
    only_balance = extract.run_extract(t_univ, feed, feeds=("balance",))
    assert set(only_balance) == {"tickers.csv"}
    both = extract.run_extract(t_univ, feed, feeds=("income", "balance"))
    assert set(both) == {"tickers.csv", "financials.csv", extract.MATCHED}
    summary = {r.staging_file: r.rows for r in extract.extract_summary(both).collect()}
    assert 0 < summary[extract.MATCHED] < summary["financials.csv"]
    one = extract.run_extract(t_univ, feed, ticker="ROBXD")
    assert {r.Ticker for r in one["stock_data.csv"].collect()} <= {"ROBXD"}


def test_merge_count_reported(spark, sf001):
    merged = P.merge_statements(read_table(spark, sf001, "feed_payloads"))
    matched = merged.filter("Matched").count()
    assert 0 < matched < merged.count()
    report = Observation()
    rows = len(jobs.merge_statements(spark, sf001, report).collect())
    assert report.get == {"rows": rows, "matched": matched}


def test_written_ranking_file_is_in_rank_order(spark, sf001, scratch):
    import glob

    import pandas as pd

    t_univ = universe.scan_universe(read_table(spark, sf001, "ticker_universe"))
    staged = extract.run_extract(t_univ, read_table(spark, sf001, "feed_payloads"), feeds=("balance",))
    rows = extract.write_extract(staged, os.path.join(scratch, "out"))
    parts = sorted(glob.glob(os.path.join(scratch, "out", "tickers.csv", "part-*.csv")))
    ranks = pd.concat([pd.read_csv(p) for p in parts])["Rank"].tolist()
    assert rows == {"tickers.csv": len(ranks)}
    assert ranks == list(range(1, len(ranks) + 1))


def test_combine_batches_keeps_duplicates(spark, sf001):
    feed = read_table(spark, sf001, "feed_payloads")
    a = feed.filter("endpoint = 'OVERVIEW'")
    both = P.combine_batches([a, None, a.drop("fetched_at")])
    assert both.count() == 2 * a.count()
    assert both.filter("fetched_at IS NULL").count() >= a.count()
    path = os.path.join(os.path.dirname(sf001), "sf0.01", "feed_payloads.parquet")
    assert P.read_landed_payloads(spark, [path, path]).count() == 2 * feed.count()


def _feed(spark, rows):
    # Made-up feed responses for the test.
    return spark.createDataFrame([(t, e, datetime.datetime(2026, 1, 2), b) for t, e, b in rows],
                                 "ticker string, endpoint string, fetched_at timestamp, body string")
