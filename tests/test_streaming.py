import os
import time

import pyarrow.parquet as pq

from stockyard.plans import loads
from stockyard.sources.payloads import ingest_daily_quotes
from stockyard.streaming.payloads import start_payload_ingest
from stockyard.streaming.quotes import start_quote_load
from stockyard.tables import read_table, table_path
from tests.oracle import assert_same_multiset


def _split_into_files(src, folder, parts, seed=7):
    """Write the rows of one Parquet file as ``parts`` files in a shuffled order, oldest first."""
    table = pq.read_table(src).to_pandas().sample(frac=1.0, random_state=seed).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = -(-len(table) // parts)
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_streaming_quote_load_equals_batch_load_across_restart(spark, sf001, scratch):
    staging = os.path.join(scratch, "parts")
    paths = _split_into_files(table_path(sf001, "staged_quotes"), os.path.join(scratch, "all"), 4)
    os.makedirs(staging)
    dim = read_table(spark, sf001, "company_dim")
    base = read_table(spark, sf001, "daily_stock")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for p in paths[:2]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    q, load = start_quote_load(spark, staging, dim, base, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = load.appended_rows().count()
    for p in paths[2:]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    q, load = start_quote_load(spark, staging, dim, base, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    streamed = load.appended_rows()
    batch = loads.load_fact(read_table(spark, sf001, "staged_quotes"), dim, base, loads.QUOTES)
    cols = loads.QUOTES.column_order[1:]
    assert first > 0
    assert streamed.groupBy("date_key", "company_key").count().filter("count > 1").count() == 0
    assert_same_multiset(streamed.select(*cols).collect(), batch.select(*cols).collect())
    assert streamed.select("stock_fact_key").distinct().count() == streamed.count()
    rejects = load.rejects().select("source_file", "line_no", "reason")
    expected = loads.rejects(read_table(spark, sf001, "staged_quotes"), dim, loads.QUOTES)
    assert_same_multiset(rejects.collect(), expected.select("source_file", "line_no", "reason").collect())


def test_streaming_payload_ingest_neither_loses_nor_repeats(spark, sf001, scratch):
    paths = _split_into_files(table_path(sf001, "feed_payloads"), os.path.join(scratch, "all"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.link(paths[0], os.path.join(landing, os.path.basename(paths[0])))
    start_payload_ingest(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in paths[1:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start_payload_ingest(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    start_payload_ingest(spark, landing, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).collect()
    expected = ingest_daily_quotes(read_table(spark, sf001, "feed_payloads"), 1).collect()
    assert_same_multiset(got, expected)


def test_registered_stream_load_matches_sql(spark, sf001):
    from stockyard import jobs
    from stockyard.streaming.quotes_sql import STREAMING_QUOTE_LOAD_SQL
    from tests.oracle import assert_same_rows
    assert_same_rows(jobs.streaming_quote_load(spark, sf001), sf001, STREAMING_QUOTE_LOAD_SQL)


def test_earlier_line_in_a_later_batch_replaces_the_stored_row(spark, scratch):
    import datetime

    import pandas as pd

    cols = ["source_file", "line_no", "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
            "volume", "market_cap", "daily_return"]
    late_line = ["b.csv", 5, "A", "2026-01-05", "9", "9", "9", "9", "9", "9", "0"]
    early_line = ["a.csv", 2, "A", "2026-01-05", "1", "1", "1", "1", "1", "1", "0"]
    other = ["b.csv", 6, "A", "2026-01-06", "2", "2", "2", "2", "2", "2", "0"]
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for i, rows in enumerate([[late_line, other], [early_line]]):
        path = os.path.join(folder, f"batch-{i}.parquet")
        pd.DataFrame(rows, columns=cols).astype({"line_no": "int64"}).to_parquet(path, index=False)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
    dim = spark.createDataFrame([(7, "A", True, datetime.date(2025, 1, 1))],
                                "company_key bigint, ticker string, is_current boolean, effective_date date")
    base = spark.createDataFrame([(1, 20250102, 7)], "stock_fact_key bigint, date_key int, company_key bigint")
    q, load = start_quote_load(spark, folder, dim, base, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                               max_files_per_trigger=1)
    q.awaitTermination()
    rows = {r.date_key: r for r in load.appended_rows().collect()}
    assert set(rows) == {20260105, 20260106}
    assert str(rows[20260105].open_price) == "1.00"
    assert len({r.stock_fact_key for r in rows.values()}) == 2


def test_stream_with_nothing_new_returns_no_rows(spark, sf001, scratch):
    from stockyard.streaming.quotes import StreamingQuoteLoad

    load = StreamingQuoteLoad(spark, read_table(spark, sf001, "company_dim"), read_table(spark, sf001, "daily_stock"),
                              os.path.join(scratch, "empty"))
    load.process_batch(read_table(spark, sf001, "staged_quotes").where("ticker = 'no such ticker'"), 0)
    assert load.appended_rows().count() == 0


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    from stockyard.streaming.quotes import StreamingQuoteLoad

    dim, fact = read_table(spark, sf001, "company_dim"), read_table(spark, sf001, "daily_stock")
    staged = read_table(spark, sf001, "staged_quotes")
    load = StreamingQuoteLoad(spark, dim, fact, os.path.join(scratch, "replay"))
    load.process_batch(staged.where("line_no % 2 = 0"), 0)
    load.process_batch(staged.where("line_no % 2 = 1"), 1)
    once = sorted(load.appended_rows().collect())
    restarted = StreamingQuoteLoad(spark, dim, fact, os.path.join(scratch, "replay"))
    restarted.process_batch(staged.where("line_no % 2 = 1"), 1)
    assert sorted(restarted.appended_rows().collect()) == once
    keys = [r.stock_fact_key for r in once]
    assert len(set(keys)) == len(keys)
