"""Classifiers, packing, language model, vector search and page text on small made-up inputs."""

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import html_text, language_model, packing, quality, top_k, toxicity
from stockyard.llm.labelled import score_texts
from stockyard.llm.ngram_trie import EliasFano
from tests.llm.conftest import prose

ODD = [None, "", "   ", "é ß", "x" * 150]


def _scores(docs, model):
    return {r.doc_id: r.score for r in score_texts(docs, model).select("row.doc_id", "score").collect()}


def test_quality_model_ranks_held_out_documents(spark, documents):
    texts = [prose(k, 80) if k % 2 else " ".join(w + "&&&" for w in prose(k, 80).split()) for k in range(200)] + ODD
    docs = documents(texts, ids=range(len(texts)))
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    scores = _scores(docs, quality.train(docs, labels, F.col("doc_id") >= 120))
    assert min(scores[k] for k in range(121, 200, 2)) > 0.5 > max(scores[k] for k in range(120, 200, 2))
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    one_class = quality.train(docs, labels.where("quality = 1"), F.lit(False))
    assert set(_scores(docs, one_class).values()) == {101 / 102}


def test_toxicity_model_ignores_which_group_is_named(spark, documents):
    # Made-up labelled sentences: one group is named mostly in toxic ones.
    def text(k):
        group = "muslims" if k % 2 and k % 10 else "christians"
        return f"{prose(k, 30)} {group} {'awfulword' if k % 2 else 'neutral'} {prose(500 + k, 30)}"

    texts = [text(k) for k in range(300)] + ODD
    docs = documents(texts, ids=range(len(texts)))
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") >= 200)
    scores = _scores(docs, model)
    assert min(scores[k] for k in range(201, 300, 2)) > 0.5 > max(scores[k] for k in range(200, 300, 2))
    named = model.score([b"muslims live here", b"christians live here", b"awfulword"])
    assert abs(named[0] - named[1]) < 0.1 and named[2] > named[0]


def test_packing_holds_every_token_once_in_the_source_mixture(spark, documents):
    texts = [prose(k, 20 + 40 * (k % 7)) for k in range(120)] + ODD + ["it's <|endoftext|> 42\tÀ la carte\n\nA"]
    pieces = packing.pack_documents(documents(texts), window=256, quantum=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k + 1), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(filled[s] == 256 for s in range(len(filled) - 1)) and max(filled.values()) <= 256
    share = sum(p.length for p in pieces if p.source is None) / sum(filled.values())
    for s in range(0, len(filled) - 4, 4):
        part = sum(p.length for p in pieces if p.source is None and s <= p.sequence_id < s + 4) / 1024
        assert abs(part - share) < 0.15


def test_elias_fano_reads_back_and_finds():
    values = np.sort(np.random.default_rng(0).choice(10 ** 7, 5000, replace=False))
    coded = EliasFano.encode(values)
    assert (coded[np.arange(5000)] == values).all()
    begin, end = np.zeros(3, np.int64), np.full(3, 5000)
    assert coded.find(begin, end, np.array([values[7], values[7] + 0, -5])).tolist() == [7, 7, -1]


def test_language_model_scores(spark, documents):
    texts = [prose(k % 20, 60) + " the end" for k in range(80)] + ODD
    docs = documents(texts, ids=range(len(texts)))
    held_out = F.col("doc_id") % 4 == 3
    got = {r.doc_id: r for r in language_model.score_documents(docs, held_out).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 4 != 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for k, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9)
        assert (got[k].n_tokens, got[k].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert got[k].score <= 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_language_model_holds_every_repeated_ngram_in_one_trie_or_many(spark, documents, monkeypatch):
    texts = [prose(k % 30, 40) + " and so on" for k in range(70)] + ODD
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(tuple(t[i:i + n]) for k, t in enumerate(tokens) if k % 4 != 3 for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(n for g, n in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)
    after = {}
    for gram, n in counts.items():
        if len(gram) > 1 and n >= 2:
            after.setdefault(gram[:-1], []).append(n)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        context = gram[:-1]
        left = (1 - sum(n - 0.75 for n in after.get(context, [])) / max(1, counts[context]))
        return (counts[gram] - 0.75) / counts[context] * (counts[gram] >= 2) + left * chance(gram[1:]) if counts[context] else chance(gram[1:])

    for rows in (1_000_000, 50):
        monkeypatch.setattr(language_model, "TRIE_ROWS", rows)
        got = language_model.score_documents(documents(texts, ids=range(len(texts))), F.col("doc_id") % 4 == 3)
        for r in got.collect():
            t = tokens[r.doc_id]
            want = sum(math.log10(chance(tuple(t[max(0, i - 2):i + 1]))) for i in range(len(t)))
            assert abs(r.score - want) <= 1e-4 * len(t)  # values are rounded to 16 bits


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * np.linspace(0.1, 2, 300)[:, None]).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None, 1.0]), (902, [math.nan]), (903, [math.inf]), (None, [9.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = {}
    for r in top_k.top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        assert got[q] == [(i, scores[i]) for i in sorted(set(range(300)) - {q}, key=lambda i: (-scores[i], i))[:7]]
    assert sorted(got) == list(range(0, 300, 20))


def test_top_k_leaves_the_vectors_to_the_tasks(spark):
    table = spark.createDataFrame([(i, [i / 100, 1.0]) for i in range(100)], "vec_id bigint, embedding array<double>")
    plan = top_k.top_k(table, F.col("vec_id") % 20 == 0, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "repartition" in plan.lower() and "Broadcast" not in plan


def test_best_rows_over_many_shards():
    # Made-up vectors with few different values, so that many scores are equal; ids come in no order and some twice.
    rng = np.random.default_rng(8)
    for scale in (1, 2 ** 14, 2.0 ** 29):  # scores exact in float32, in float64, and in neither
        matrix = rng.integers(-2, 3, (900, 4)) * scale
        ids = rng.permutation(np.arange(900) % 880)
        best = top_k.BestRows(ids[:40], matrix[:40], 7)
        for begin in range(0, 900, 250):
            best.meet(ids[begin:begin + 250], matrix[begin:begin + 250])
        whole = np.vectorize(int, otypes=[object])(matrix)
        for i in range(40):
            scores = whole @ whole[i]
            want = sorted((-s, name) for s, name in zip(scores, ids) if name != ids[i])[:7]
            assert [(-s, name) for s, name in zip(best.scores[i], best.found[i])] == want


def test_page_text_over_unseen_layouts(spark):
    rng, trees = np.random.default_rng(99), html_text.trained_trees()
    right = total = 0
    for _ in range(60):
        page = html_text.Page(html_text.training_page(rng))
        own = html_text.features(page)[:, 1]
        inside = np.zeros(len(own), bool)
        for i in range(1, len(own)):
            inside[i] = (inside[page.parent[i]] or page.marked[i]) and not page.words[i] & {"ad", "ads", "advert", "banner", "sponsored", "promo"}
        kept = html_text.kept_nodes(page, trees.probability(html_text.features(page)), own > 0)
        right += own[kept == inside].sum()
        total += own.sum()
    assert right / total > 0.95
    # Made-up pages for the test.
    story = "<article><h1>Title &amp; more</h1><p>First  part,\n<b>bold</b>ly told.<p>Second part here.</article>"
    pages = [f"<body><nav><ul><li><a href=x>Home</a></ul></nav>{story}<footer>&copy; us</footer>", None, "", "<div", "<script>x</script>"]
    table = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id bigint, url string, html string")
    got = [r.text for r in html_text.extract_text(table).orderBy("page_id").collect()]
    assert got == ["Title & more First part, boldly told. Second part here.", "", "", "", ""]


def test_page_text_where_optional_end_tags_are_left_out():
    # Made-up page for the test.
    story = "<article><h1>A title</h1><p>First part, told at length.<p>Second part here, and no more.</article>"
    text, trees = "A title First part, told at length. Second part here, and no more.", html_text.trained_trees()
    head = "<html><head><meta charset=utf-8><title>Site</title><style>p {}</style>"
    for page in (f"{head}</head><body>{story}</body>", f"{head}<body>{story}", f"{head}{story}",
                 f"{head}<body><datalist><option>One<option>Two</datalist>{story}"):
        assert html_text.main_text(page, trees) == text


def test_page_text_outside_block_elements():
    # Made-up pages for the test, written by hand.
    story = "This page was written without any tags. It tells a short story, and then it ends. " * 4
    trees = html_text.trained_trees()
    for page in (story, f"<body>{story}", f"<html><body><br>{story}<br></body></html>", f"{story}<footer>&copy; us, 2020</footer>",
                 f"<nav><ul><li><a href=x>Home</a></ul></nav><i>{story}</i>"):
        assert html_text.main_text(page, trees) == story.strip()
    assert html_text.main_text("Hi <b>there</b>", trees) == "Hi there"
