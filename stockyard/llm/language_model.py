"""Score documents with an n-gram language model of the corpus.

Tokens are words (see :mod:`stockyard.llm.words`) and one end token per document. All counts
cover all training documents, and every n-gram that occurs ``LEAST`` times or more is in the model,
whatever the size of the corpus. An n-gram is only counted when its parts are frequent enough to allow it.

Unigram probabilities are ``(count + 0.5) / (tokens + 0.5 * (words + 1))``; longer contexts use
interpolated absolute discounting. The log probability of a document is then a sum of one value per
occurrence of an n-gram: what the n-gram adds to the shorter context, and its own weight as a context.

The n-grams lie in tries of about ``TRIE_ROWS`` n-grams each. A trie holds a range of contexts: all n-grams whose
first two words have their hash in the range, so that even a very common first word is spread. Tasks build
the tries, Spark writes them to the shared folder, and the tasks that score map the files and look up
every n-gram of their texts there.

Defined results: a null or empty text is just the end token; rows with null or repeated ids are scored
like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.ngram_trie import Trie
from stockyard.llm.words import U, Words, lookup, mix, slices
from stockyard.session import checkpoint_subdir

ORDER = 3
LEAST = 2
DISCOUNT = 0.75
END = U(0x5BF03635)
HELD_COUNTS = 1_500_000
PART_TOKENS = 1_000_000
TRIE_ROWS = 2_000_000
SCORED_TOKENS = 1_000_000
_TRIE_COLUMNS = ["head", "length", "context", "last", "value"]


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, each text closed by the end token, and where each text begins (and the last ends)."""
    words = Words(texts)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def gram_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of n-grams, from the keys of all their words but the last and of all but the first."""
    return mix(context * U(0x9E3779B97F4A7C15) + suffix)


def grams(hashes: np.ndarray, begins: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each token, for n up to ``order``, and how many tokens of its text precede it.

    An n-gram with fewer than n - 1 tokens before its last one spans two texts and does not count.
    """
    keys = [hashes]
    for _ in range(order - 1):
        keys.append(np.concatenate([keys[-1][:1], gram_keys(keys[-1][:-1], keys[-1][1:])]))
    return keys, np.arange(len(hashes)) - np.repeat(begins[:-1], np.diff(begins))


class KeyFilter:
    """Tells most keys outside a set from those inside it. Its size follows the set, up to 32 MB."""

    def __init__(self, keys: DataFrame):
        self.bits = min(28, max(10, (16 * keys.count()).bit_length()))
        place = F.shiftrightunsigned("key", 64 - self.bits)
        found = keys.select(F.shiftrightunsigned(place, 6).alias("at"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit")) \
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        self.seen = np.zeros(1 << (self.bits - 6), U)
        self.seen[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(U)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> U(64 - self.bits)
        return (self.seen[(place >> U(6)).astype(np.int64)] >> (place & U(63)) & U(1)).astype(bool)


def _grouped(columns: list[np.ndarray], n: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct words, or n-grams given by two keys, in order of their own key: that key, their columns and their counts."""
    keys = columns[0] if len(columns) == 1 else gram_keys(*columns)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return keys[first], [c[order[first]] for c in columns], np.diff(first, append=len(keys)) if n is None else np.add.reduceat(n[order], first)


def _counted(columns_of: Callable[[list[bytes]], list[np.ndarray]], out: Callable[..., pa.RecordBatch]) -> Callable:
    """Count words or n-grams over the texts of a task, handing on partial counts whenever many are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list[np.ndarray], np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            return out(*_grouped([np.concatenate(c) for c in zip(*(c for c, _ in held))], np.concatenate([n for _, n in held])))

        for batch in batches:
            for _, texts in slices(batch):
                held.append(_grouped(columns_of(texts))[1:])
                if sum(len(n) for _, n in held) > HELD_COUNTS:
                    yield merged()
                    held = []
        if sum(len(n) for _, n in held):
            yield merged()
    return run


def _word_rows(keys: np.ndarray, _: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _blocks(bits: int) -> Callable[..., pa.RecordBatch]:
    """Put the counts of all n-grams whose keys begin with the same ``bits`` in one row."""
    def rows(keys: np.ndarray, columns: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        part = (keys >> U(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        cuts = [*first.tolist(), len(keys)]
        packed = [pa.array([c[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for c in (*columns, n)]
        return pa.RecordBatch.from_arrays([pa.array(part[first]), *packed], names=["part", "context", "suffix", "n"])
    return rows


def _summed(blocks: pa.Table) -> pa.Table:
    """Add up the counts of one part and keep the n-grams that occur often enough."""
    context, suffix, n = (np.frombuffer(b"".join(blocks.column(c).to_pylist()), kind)
                          for c, kind in (("context", U), ("suffix", U), ("n", np.int64)))
    keys, columns, n = _grouped([context, suffix], n)
    often = n >= LEAST
    return pa.table({"key": keys[often].view(np.int64), "context": columns[0][often].view(np.int64),
                     "suffix": columns[1][often].view(np.int64), "n": n[often]})


@dataclass
class TrieFiles:
    """Tries in the shared folder; number i holds the keys whose leading ``bits`` are i."""

    files: dict[int, str]
    bits: int

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> U(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)

    def open(self) -> dict[int, Trie]:
        return {number: Trie.open(path if path.startswith("/") else SparkFiles.get(path)) for number, path in self.files.items()}

    @classmethod
    def write(cls, rows: DataFrame, size: int, range_key: str, build: Callable[[pa.Table], Trie], folder: str) -> TrieFiles:
        """Build one trie for each range of ``range_key`` and write it as a file of its own; ``size`` is the number of rows."""
        spark, bits = rows.sparkSession, (size // TRIE_ROWS).bit_length()
        number = F.shiftrightunsigned(range_key, 64 - bits).cast("int") if bits else F.lit(0)

        def built(key: tuple, table: pa.Table) -> pa.Table:
            return pa.table({"number": pa.array([key[0].as_py()], pa.int32()), "trie": [build(table).to_bytes()]})

        # The text writer puts out the bytes of a string as they are, on any file system.
        tries = rows.withColumn("number", number).select("number", *[c for c in rows.columns if c != "head"]).groupBy("number").applyInArrow(built, "number int, trie binary")
        with _freed_shuffles(spark):
            tries.select("number", F.col("trie").cast("string").alias("value")).write.partitionBy("number").text(folder)
        files = {}
        for uri in spark.read.text(folder).inputFiles() if size else []:
            at = int(uri.split("/number=")[1].split("/")[0])
            if uri.startswith("file:"):
                files[at] = "/" + uri[5:].lstrip("/")
            else:  # each machine fetches its copy from the shared store
                spark.sparkContext.addFile(uri)
                files[at] = uri.rsplit("/", 1)[1]
        return cls(files, bits)


@dataclass
class Model:
    words: TrieFiles
    ngrams: TrieFiles
    tokens: int
    unseen: float


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of a query as soon as it ends, not when the driver next collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _words_trie(table: pa.Table) -> Trie:
    keys = table.column("key").to_numpy().view(U)
    order = np.argsort(keys)
    return Trie(keys[order], table.column("chance").to_numpy()[order], table.column("value").to_numpy()[order])


def _ngrams_trie(table: pa.Table) -> Trie:
    """The trie of all n-grams in the rows ``length, context, last, value``; with each it has the n-gram before its last word."""
    length, value = table.column("length").to_numpy(), table.column("value").to_numpy()
    context, last = (table.column(c).to_numpy().view(U) for c in ("context", "last"))
    trie = Trie(np.unique(np.concatenate([context[length == 2], last])), np.zeros(0), np.zeros(0))
    # By key: the place of each n-gram of the level above, and its words.
    known, entry, spelled = trie.words, np.arange(len(trie.words)), [trie.words]
    longest = int(length.max())
    for n in range(2, longest + 1):
        own = np.flatnonzero(length == n)
        above = lookup(known, context[own])
        number = entry[above] * len(trie.words) + lookup(trie.words, last[own])
        order = np.argsort(number)
        trie.add_level(number[order], value[own][order])
        if n == longest:
            break
        spelled = [w[above][order] for w in spelled] + [last[own][order]]
        keys = spelled
        while len(keys) > 1:
            keys = [gram_keys(a, b) for a, b in zip(keys, keys[1:])]
        entry = np.argsort(keys[0])
        known, spelled = keys[0][entry], [w[entry] for w in spelled]
    return trie


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count all n-grams, give each its value and store them in tries."""
    texts, spark = docs.select("text"), docs.sparkSession
    folder = checkpoint_subdir(spark, f"ngrams-{uuid.uuid4().hex}")

    def written(table: DataFrame, name: str) -> DataFrame:
        with _freed_shuffles(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = written(texts.mapInArrow(_counted(lambda t: [token_hashes(t)[0]], _word_rows), "key bigint, n bigint")
                     .groupBy("key").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unseen = tokens + 0.5 * (distinct + 1)
    chance = F.log10((F.col("n") + 0.5) / F.lit(unseen))
    # ``chance``: log10 probability of the last word after the others; ``gain``: what the n-gram adds to the shorter
    # context; ``head``: key of the first two words, which decides on the trie.
    level = counts.select("key", "n", chance.alias("chance"), chance.alias("gain"), F.col("key").alias("last"), F.col("key").alias("head"))
    parts, stored, size = KeyFilter(counts.where(F.col("n") >= LEAST)), [], 0
    for length in range(2, order + 1):
        found = _pairs(texts, length, parts, tokens)
        if length == order:  # nothing looks up the longest n-grams by key
            found = found.drop("key")
        found = written(found, f"counts{length}")
        weights = written(
            found.groupBy("context").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
            .join(level.select(F.col("key").alias("context"), F.col("n").alias("total"), "head"), "context")
            .select("context", "total", "head", F.log10(1 - F.col("taken") / F.col("total")).cast("float").alias("weight")),
            f"contexts{length}")
        finished = _valued(level, weights)
        if length == 2:
            words = TrieFiles.write(finished.select("key", "chance", "value"), distinct, "key", _words_trie, f"{folder}/word-tries")
        else:
            stored.append(written(finished.select(*_TRIE_COLUMNS), f"ngrams{length - 1}"))
        lower = level.select(F.col("key").alias("suffix"), F.col("chance").alias("lower"), "last")
        # ``share``: log10 of what the context gives the n-gram, over the context's weight.
        weighed = found.join(weights, "context").withColumn(
            "share", (F.log10((F.col("n") - DISCOUNT) / F.col("total")) - F.col("weight")).cast("float"))
        level = weighed.join(lower, "suffix").withColumn("gain", F.log10(1 + F.pow(F.lit(10.0), F.col("share") - F.col("lower"))).cast("float"))
        size += found.count()
        if length < order:
            parts = KeyFilter(found)
            level = written(level.select(
                "key", "n", (F.col("weight") + F.col("lower") + F.col("gain")).cast("float").alias("chance"), "gain", "last",
                F.col("key" if length == 2 else "head").alias("head"), "context", F.lit(length).alias("length")), f"values{length}")
        else:
            stored.append(written(level.select("head", F.lit(length).alias("length"), "context", "last", F.col("gain").alias("value")),
                                  f"ngrams{length}"))
        for used in (f"counts{length}", f"contexts{length}", f"values{length - 1}" if length > 2 else "words"):
            _remove(spark, f"{folder}/{used}")
    ngrams = reduce(DataFrame.unionByName, stored)
    return Model(words, TrieFiles.write(ngrams, size, "head", _ngrams_trie, f"{folder}/tries"), tokens, unseen)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote and does not need any more."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def _pairs(texts: DataFrame, length: int, parts: KeyFilter, tokens: int) -> DataFrame:
    """``key, context, suffix, n`` of all n-grams of this length that occur often enough."""
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def columns_of(batch: list[bytes]) -> list[np.ndarray]:
        keys, before = grams(*token_hashes(batch), length - 1)
        known = shared.value.may_hold(keys[-1])
        possible = known[:-1] & known[1:] & (before[1:] >= length - 1)
        return [keys[-1][:-1][possible], keys[-1][1:][possible]]

    # Spark moves blocks of counts, not single ones: most n-grams occur once, so counts in the tasks hardly make them fewer.
    blocks = texts.mapInArrow(_counted(columns_of, _blocks((tokens // PART_TOKENS).bit_length())),
                              "part bigint, context binary, suffix binary, n binary")
    return blocks.groupBy("part").applyInArrow(_summed, "key bigint, context bigint, suffix bigint, n bigint")


def _valued(level: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``value``: an n-gram counts for what it adds and, before the next word, for its weight as a context."""
    return level.join(weights.select(F.col("context").alias("key"), "weight"), "key", "left") \
        .withColumn("value", (F.col("gain") + F.coalesce("weight", F.lit(0.0))).cast("float"))


def _ngram_values(tries: dict[int, Trie], numbers: np.ndarray, distinct: np.ndarray, which: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each token, the sum of the values of all n-grams of two words or more that end there.

    ``numbers``: the trie of the two words that end at each token; ``distinct[which]``: the tokens, the distinct ones
    in order; ``before``: how many tokens of its text precede it.
    """
    total = np.zeros(len(which))
    pairs = np.flatnonzero(before >= 1)
    if len(tries) < 1 << 15:
        numbers = numbers.astype(np.int16)  # sorted by counting
    pairs = pairs[np.argsort(numbers[pairs], kind="stable")]
    cuts = np.searchsorted(numbers[pairs], np.arange(int(numbers.max(initial=0)) + 2))
    words = np.full(len(distinct), -1)
    for number, trie in tries.items():
        at = pairs[cuts[number]:cuts[number + 1]] if number + 1 < len(cuts) else pairs[:0]
        asked = np.zeros(len(distinct), bool)
        for step in range(-1, len(trie.levels)):
            asked[which[np.minimum(at + step, len(which) - 1)]] = True
        asked = np.flatnonzero(asked)
        words[asked] = trie.word_ids(distinct[asked])
        entry = words[which[at - 1]]
        for level, stored in enumerate(trie.levels):
            entry = trie.find(level, entry, words[which[at]])
            found = entry >= 0
            at, entry = at[found], entry[found]
            total[at] += stored.values(entry)
            inside = before[np.minimum(at + 1, len(which) - 1)] >= level + 2
            inside &= at + 1 < len(which)
            at, entry = at[inside] + 1, entry[inside]
    return total


def _token_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``SCORED_TOKENS`` tokens, the tokens, and where each text begins: a visit to a trie serves many texts."""
    row, held = 0, []
    for part, texts in slices(batch):
        held.append(token_hashes(texts))
        row += len(part)
        if sum(len(h) for h, _ in held) >= SCORED_TOKENS or row == len(batch):
            sizes = np.concatenate([np.diff(b) for _, b in held])
            yield batch.slice(row - len(sizes), len(sizes)), np.concatenate([h for h, _ in held]), np.concatenate([[0], np.cumsum(sizes)])
            held = []


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document."""
    model = train(docs.where(~held_out), order)
    new_word = np.log10(0.5 / model.unseen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries = model.words.open(), model.ngrams.open()
        for batch in batches:
            for part, hashes, begins in _token_groups(batch):
                distinct, which = np.unique(hashes, return_inverse=True)
                known, base, value = np.zeros(len(distinct), np.int64), np.full(len(distinct), new_word), np.full(len(distinct), new_word)
                numbers = model.words.numbers(distinct)
                for number, trie in words.items():
                    own = np.flatnonzero(numbers == number)
                    ids = trie.word_ids(distinct[own])
                    own, ids = own[ids >= 0], ids[ids >= 0]
                    known[own], base[own], value[own] = 1, trie.unigram[ids], trie.value[ids]
                keys, before = grams(hashes, begins, 2)
                longer = _ngram_values(tries, model.ngrams.numbers(keys[1]), distinct, which, before)
                sums = [np.add.reduceat(v, begins[:-1]) for v in (known[which], base[which], value[which] + longer)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(begins)), pa.array(sums[0]),
                     pa.array(np.full(len(part), model.tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
