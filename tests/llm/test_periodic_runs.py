"""Runs of made-up texts against a comparison of every word with the words after it."""

import random

import numpy as np
import pytest

from stockyard.llm import periodic_runs as P


def plain(words, least):
    """All runs, by trying every period from the smallest on."""
    coded = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0, int)
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = np.diff(coded[period:] == coded[:-period], prepend=False, append=False)
        for begin, end in np.flatnonzero(equal).reshape(-1, 2).tolist():
            length = end - begin + period
            inside = any(s <= begin and begin + length <= s + n for s, n, _ in found)
            if length >= max(least, 2 * period) and not inside:
                found.append((begin, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_equals_plain_search(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = [bytes([97 + rng.randrange(letters)]) for _ in range(rng.randint(0, 50))] * rng.randint(1, 4)
        words += [b"end"] + words[:rng.randint(0, 30)]
        least = rng.choice([2, 5, 12])
        assert P.document_runs(words, least) == plain(words, least)


def test_rows_and_description(spark, documents):
    say = "one two three four "
    texts = ["Well " + say * 4 + "done", "no repeats at all", "", None, "\t\n ", say * 2, "é " * 12, say * 4]
    found = {r.doc_id: r for r in P.find_runs(documents(texts, [1, 2, 3, 4, 5, 6, 7, None])).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 16, 4)] and found[1].collapsed == "Well one two three four done"
    assert found[None].runs[0].length == 16 and found[7].collapsed == "é"
    assert [found[i].runs for i in (2, 3, 4, 5, 6)] == [[]] * 5
    assert [found[i].collapsed for i in (2, 3, 4, 5, 6)] == ["no repeats at all", "", "", "", (say * 2).strip()]
    described = P.describe(P.find_runs(documents(texts[:2]))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in described] == [(1, 1, 16, 4, 4000), (0, None, None, None, None)]
    assert P.find_runs(documents([])).count() == 0


def test_ties_take_the_smaller_start(spark, documents):
    text = "a b " * 8 + "x " + "c d " * 8
    row = P.describe(P.find_runs(documents([text]))).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 16, 2)


def test_very_long_texts():
    assert P.document_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    words = [b"%d" % (i % 70_000) for i in range(150_000)]
    assert P.document_runs(words) == [(0, 150_000, 70_000)]
