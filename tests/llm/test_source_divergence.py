"""Distances and marked terms of sources against a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stockyard.llm import source_divergence as S
from stockyard.llm.perfect_hash import PerfectHash

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id bigint, text string, lang string, source string, n string, term string, shard int"


def plain(rows, least, top):
    found, texts = {}, defaultdict(list)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        texts[lang or ""].append((source or "", words))
    for lang, docs in texts.items():
        held = Counter(w for _, words in docs for w in set(words))
        kept = [w for w in held if held[w] >= least]
        counts = {s: Counter(w for source, words in docs if source == s for w in words if held[w] >= least) for s, _ in docs}
        counts[None] = sum(counts.values(), Counter())
        p = {s: {w: 1 + 10 ** 9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            apart = {o: sum(abs(p[s][w] - p[o][w]) for w in kept) for o in counts if o not in (s, None)}
            more = {w: p[s][w] - p[None][w] for w in kept if counts[s][w] and p[s][w] > p[None][w]}
            for part, values, limit in (("pair", apart, None), ("term", more, top)):
                for rank, (_, item) in enumerate(sorted((-v, k.encode()) for k, v in values.items())[:limit], 1):
                    found[lang, s, part, item.decode()] = values[item.decode()], rank
    return found


def measured(spark, rows, **limits):
    result = S.source_divergence(spark.createDataFrame(rows, SCHEMA), **limits)
    return {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in result.collect()}


@pytest.fixture()
def rows():
    rng = random.Random(3)
    words = ["Apple", "apple", "Ärger", "ärger", "x1y", "日本", "don't", "zoo", "a", "B", *(f"w{chr(97 + i)}" for i in range(20))]
    made = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 30))),
             rng.choice(["en", "en", "de", None]), rng.choice(["web", "web", "web", "news", None, "empty"]), "n", "t", 1)
            for i in range(200)]
    made = [(*r[:1], "1 2 3", *r[2:]) if r[3] == "empty" else r for r in made]
    return made + made[:5] + [(None, None, "en", "web", "n", "t", 1), (9, "", "fr", "a", "n", "t", 1), (9, "x", "fr", "b", "n", "t", 1)]


def test_equals_a_plain_count(spark, rows):
    assert measured(spark, rows, least=5, top=4) == plain(rows, 5, 4)


def test_many_shards_and_packs(spark, rows, monkeypatch):
    for name, value in {"SHARD_BYTES": 500, "PACK_BYTES": 700, "_CELLS": 8}.items():
        monkeypatch.setattr(S, name, value)
    assert measured(spark, rows, least=5, top=4) == plain(rows, 5, 4)


def test_nothing_kept_and_no_rows(spark, rows):
    assert measured(spark, rows, least=1000) == plain(rows, 1000, 50)
    assert measured(spark, []) == {}


def test_long_text(spark):
    rows = [(1, "alpha beta " * 300_000, "en", "web", "n", "t", 1), (2, "alpha", "en", "news", "n", "t", 1)]
    assert measured(spark, rows, least=1) == plain(rows, 1, 50)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1000, 20_000])
def test_perfect_hash(size):
    keys = [f"key{i}é".encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.find(keys).tolist()) == list(range(size))
    assert (table.find([b"other", b"key", b"key1"]) == -1).all()
