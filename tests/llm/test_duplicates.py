"""Line, passage and near-duplicate removal against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm import decontamination, line_dedup, near_duplicates, repeated_passages
from stockyard.llm.components import connected_components
from tests.llm.conftest import prose

ODD = [None, "", "   ", "é ß", "x" * 150]


def _passages(texts):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            window = raw[p:p + 100]
            if window in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(window)
        out.append((len(raw), sum(gone), bytes(b for b, g in zip(raw, gone) if not g)))
    return out


@pytest.mark.parametrize("bucket_rows", [1_000_000, 1])
def test_repeated_passages_equal_brute_force(spark, documents, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", bucket_rows)
    rng, shared = random.Random(4), [prose(k, 40) for k in range(4)]
    texts = [*ODD, "ab" * 300]
    for k in range(40):
        a, b = rng.choice(shared), prose(100 + k, rng.randint(1, 60))
        cut = rng.randint(0, 120)
        texts.append(b + a[cut:cut + rng.choice([99, 100, 101, 170])] + prose(200 + k, 9))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeated(documents(texts)).collect()}
    assert [got[i + 1] for i in range(len(texts))] == _passages(texts)


def test_buckets_that_split_one_group_are_compared(spark):
    row = dict(zip(("kind", "doc_id", "start", "n", "token", "rest", "token2", "rest2"), (2, 1, 0, 0, 5, 5, 7, 7)))
    edges = [row, row | {"doc_id": 4, "start": 3, "n": 1, "token": 7, "rest": 7}, row | {"doc_id": 6, "n": 2, "token": 7, "rest": 7}]
    decided = spark.createDataFrame([tuple(e.values()) for e in edges], repeated_passages._ROW)
    assert {tuple(r) for r in repeated_passages._across_buckets(decided).collect()} == {(4, 3, 1), (6, 0, 1)}


def test_shared_lines_keep_their_last_holder(spark, documents):
    line = "A line that is long enough to be compared with others"
    texts = [f"{prose(k, 5)}\n  {line.upper() if k % 2 else line}\t\n{line}\nshort" for k in range(6)] + [*ODD, line[:30], "a\n\n"]
    rows = line_dedup.drop_shared_lines(documents(texts)).select("row.doc_id", "row.pos", "text", "n_lines", "n_dropped").collect()
    got = {r.doc_id: r for r in rows}
    assert [got[i].n_dropped for i in range(1, 7)] == [2, 2, 2, 2, 2, 0]
    assert got[1].text == f"{prose(0, 5)}\nshort" and got[6].text == texts[5]
    assert [got[i + 1].text for i in range(6, len(texts))] == [t or "" for t in texts[6:]]
    assert got[len(texts)].n_lines == 3 and got[7].n_lines == 1


def test_line_runs_are_merged_and_find_new_lines(spark, documents):
    runs = line_dedup.LineRuns(spark, fanout=2)
    batches = [documents([f"{'x' * 50}{k}\n{'shared ' * 10}"], ids=[k]) for k in range(5)]
    for batch in batches:
        runs.add(line_dedup.long_lines(batch))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.docs for r in runs.entries().collect()) == [1] * 5 + [5]
    assert runs.unseen(line_dedup.long_lines(documents([f"{'x' * 50}3\n{'new ' * 20}"], ids=[9]))).count() == 1


def _near(texts, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [r + 1 for r in root], [len(s) for s in sets]


@pytest.mark.parametrize("parts", [False, True])
def test_near_duplicate_groups_equal_brute_force(spark, documents, monkeypatch, parts):
    if parts:  # cut every band and cluster into parts
        monkeypatch.setattr(near_duplicates, "BAND_ROWS", 5)
        monkeypatch.setattr(near_duplicates, "CLUSTER_SHINGLES", 900)
    rng = random.Random(1)
    texts = [*ODD, "one two", "One  TWO", prose(0, 200)]
    for k in range(50):
        words = prose(k % 3, 200).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = "changed"
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(texts), 85).collect()}
    groups, sizes = _near(texts, 85)
    assert [got[i + 1].component_id for i in range(len(texts))] == groups
    assert [got[i + 1].n_shingles for i in range(len(texts))] == sizes


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_benchmark_passages_are_found_inside_documents(spark, documents):
    items = [prose(900 + k, 20 + 7 * k) for k in range(6)] + [None, "", "a b c"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    changed = items[5].split()
    changed[2] = "other"
    texts = [*ODD, "a b c", prose(1, 300), *(f"{prose(k, 50)} {items[k].upper()}. {prose(50 + k, 70)}" for k in range(6)), " ".join(changed)]
    for items_per_pass in (20_000, 3):
        found = decontamination.benchmark_matches(documents(texts), benchmark, items_per_pass)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(8 + k, k) for k in range(6)} | {(14, 5)}


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents(["x"]).where("false")
    assert repeated_passages.remove_repeated(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert decontamination.benchmark_matches(empty, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_rows_without_or_with_repeated_ids_stay(spark, documents):
    docs = documents([prose(1, 60)] * 4, ids=[None, 5, 5, 7])
    assert docs.where(F.col("doc_id").isNull()).count() == 1
    near = near_duplicates.near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.kept) for r in near.collect()) == [(0, True), (5, True), (5, True), (7, False)]
    cut = {(r.doc_id, r.n_removed) for r in repeated_passages.remove_repeated(docs).collect()}
    assert cut == {(None, 0), (5, 0), (7, len(prose(1, 60)))}


def test_sketch_registers_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = near_duplicates.sketches([items[:2500], items[500:]])
    assert abs((a == b).mean() - 2000 / 3000) < 0.2
    merged = near_duplicates.sketches([items])[0]
    assert (np.maximum(a, b) == merged).all()


def test_documents_that_share_an_id_but_differ_stay_whole(spark, documents):
    shared, long = prose(1, 60), prose(2, 20_000)
    texts = [shared, shared + " end", long, shared + " more", long]
    got = repeated_passages.remove_repeated(documents(texts, [1, 1, 2, 3, 4])).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got) == sorted(
        [(1, len(shared), 0), (1, len(shared) + 4, 0), (2, len(long), 0), (3, len(shared) + 5, 0), (4, len(long), len(long))])
