"""Compare the vocabulary of the sources of each language: how far apart two sources are, and which terms mark one.

Terms are runs of letters A-Z (in lower case) and of characters beyond ASCII. Two passes read the texts. The
first counts, exactly, the documents that hold each term and keeps the common terms. They are cut into shards,
and each shard gets a minimal perfect hash, which gives every term a place in a dense array. The hashes are
sent to all tasks, and the second pass adds to one array of counts for each source. A broadcast holds
shards of ``PACK_BYTES`` at most; a larger vocabulary is recounted pack by pack.

A term's share of a source is smoothed: ``p = 1 + floor(10^9 * (count + 5) / (all counts + 5 * kept terms))``.
The distance of two sources is the sum over all kept terms of the difference of their shares, in whole numbers.

Defined results: null texts, languages and sources count as empty text. A source without terms has the share of
an empty one; where no term is kept, all distances are 0. Rows with null or repeated ids count like any other.
"""

from __future__ import annotations

import pickle
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.perfect_hash import PerfectHash
from stockyard.llm.words import slices
from stockyard.session import checkpoint_subdir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SHARD_BYTES = 1 << 18
PACK_BYTES = 48 << 20
HELD_TERMS = 1_000_000
HELD_PLACES = 4_000_000
_CELLS = 2_000_000
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
COUNTS = "lang string, shard int, source string, term string, n bigint"


def terms(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def document_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, n``: the number of documents of the language that hold the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(found)), pa.array(list(found), pa.binary()).cast(pa.string()),
                     pa.array(list(found.values()), pa.int64())], names=["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for part, texts in slices(batch):
                for lang, text in zip(part.column("lang").to_pylist(), texts):
                    held[lang].update(set(terms(text)))
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from flushed()
        yield from flushed()

    return docs.select("lang", "text").mapInArrow(run, "lang string, term string, n bigint") \
        .groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _perfect_hashes(kept: DataFrame) -> DataFrame:
    """``lang, shard, size, hash``: the pickled perfect hash of each shard and about how many bytes it takes."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        keys = table.column("term").cast(pa.binary()).to_pylist()
        return pa.table({"lang": [key[0].as_py()], "shard": pa.array([key[1].as_py()], pa.int32()),
                         "size": [sum(map(len, keys)) + 64 * len(keys)], "hash": [pickle.dumps(PerfectHash(keys))]})

    return kept.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, size bigint, hash binary")


def _packs(sizes: list) -> Iterator[list]:
    """Shards that may be sent together."""
    pack, held = [], 0
    for row in sizes:
        if pack and held + row.size > PACK_BYTES:
            yield pack
            pack, held = [], 0
        pack.append(row)
        held += row.size
    if pack:
        yield pack


def _recount(docs: DataFrame, hashes: dict[str, dict[int, PerfectHash]], shards: dict[str, int]) -> DataFrame:
    """Occurrences of the terms in the given perfect hashes, counted in dense arrays by source."""
    shared = docs.sparkSession.sparkContext.broadcast((hashes, shards))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, shards = shared.value
        held: dict[tuple[str, str, int], np.ndarray] = {}

        def flushed() -> Iterator[pa.RecordBatch]:
            spelled = {}
            for (lang, source, shard), counts in held.items():
                if (lang, shard) not in spelled:
                    spelled[lang, shard] = pa.array(hashes[lang][shard].keys, pa.binary()).cast(pa.string())
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(at)), pa.repeat(pa.scalar(shard, pa.int32()), len(at)), pa.repeat(source, len(at)),
                     spelled[lang, shard].take(pa.array(at)), pa.array(counts[at])], names=["lang", "shard", "source", "term", "n"])
            held.clear()

        for batch in batches:
            for part, texts in slices(batch):
                found: dict[tuple[str, str], Counter] = defaultdict(Counter)
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                    if lang in hashes:
                        found[lang, source].update(terms(text))
                for (lang, source), words in found.items():
                    strings, numbers = list(words), np.fromiter(words.values(), np.int64, len(words))
                    shard_of = np.fromiter(map(zlib.crc32, strings), np.int64, len(strings)) % shards[lang]
                    for shard, table in hashes[lang].items():
                        own = np.flatnonzero(shard_of == shard)
                        places = table.find([strings[i] for i in own])
                        counts = held.setdefault((lang, source, shard), np.zeros(len(table.keys), np.int64))
                        counts[places[places >= 0]] += numbers[own[places >= 0]]
                if sum(map(len, held.values())) > HELD_PLACES:
                    yield from flushed()
        yield from flushed()

    return docs.mapInArrow(run, COUNTS)


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, shard, source, term, n``: how often each source uses each kept term, where it does at all."""
    spark, folder = docs.sparkSession, checkpoint_subdir(docs.sparkSession, f"terms-{uuid.uuid4().hex}")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    kept = written(document_counts(docs).where(F.col("n") >= least).select("lang", "term"), "kept")
    # One row for each language: how many shards its kept terms need.
    shards = {r.lang: r.shards for r in kept.groupBy("lang").agg(
        F.ceil(F.sum(F.octet_length("term") + 64) / SHARD_BYTES).cast("int").alias("shards")).collect()}
    if not shards:
        return spark.createDataFrame([], COUNTS)
    number = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("lang")]
    hashes = written(_perfect_hashes(kept.withColumn("shard", (F.crc32("term") % number).cast("int"))), "hashes")
    parts = []
    for pack in _packs(hashes.select("lang", "shard", "size").orderBy("lang", "shard").collect()):
        first, last = pack[0], pack[-1]
        inside = (F.struct("lang", "shard") >= F.struct(F.lit(first.lang), F.lit(first.shard))) \
            & (F.struct("lang", "shard") <= F.struct(F.lit(last.lang), F.lit(last.shard)))
        found: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        for row in hashes.where(inside).collect():
            found[row.lang][row.shard] = pickle.loads(row.hash)
        part = _recount(docs, dict(found), shards).groupBy("lang", "shard", "source", "term").agg(F.sum("n").alias("n"))
        parts.append(f"counts{len(parts)}")
        written(part, parts[-1])
    return spark.read.parquet(*[f"{folder}/{p}" for p in parts])


def _share(count, total):
    """The smoothed share in whole billionths; decimals, since the product may pass 64 bits."""
    return 1 + F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)"),
                               total.cast("decimal(20,0)"))


def _distances(shares: DataFrame, empty: dict[str, list[tuple[str, int]]]) -> DataFrame:
    """``lang, source, item, value``: the distance of every two sources over the terms of each shard."""
    shared = shares.sparkSession.sparkContext.broadcast(empty)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        names, base = zip(*shared.value[key[0].as_py()])
        number = {name: i for i, name in enumerate(names)}
        term = table.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        source = np.array([number[s] for s in table.column("source").to_pylist()])
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], source[order], table.column("p").to_numpy()[order]
        total, step = np.zeros((len(names), len(names)), np.int64), max(1, _CELLS // len(names))
        for begin in range(0, int(term[-1]) + 1, step):
            low, high = np.searchsorted(term, [begin, begin + step])
            width = int(term[high - 1]) - begin + 1
            dense = np.repeat(np.array(base, np.int64)[:, None], width, 1)
            dense[source[low:high], term[low:high] - begin] = share[low:high]
            for i in range(len(names)):
                total[i] += np.abs(dense - dense[i]).sum(1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        sources = pa.array(names, pa.string())
        return pa.table({"lang": pa.repeat(key[0], len(one)), "source": sources.take(pa.array(one)),
                         "item": sources.take(pa.array(other)), "value": total[one, other]})

    return shares.groupBy("lang", "shard").applyInArrow(run, "lang string, source string, item string, value bigint") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the other sources of the language by distance, part ``term`` the ``top`` terms that the
    source uses more than the language does.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs, least)
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # One row for each source: the result has one for every two of them.
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", (F.coalesce("total", F.lit(0)) + 5 * F.col("kept")).alias("size"),
        (F.col("lang_total") + 5 * F.col("kept")).alias("lang_size"))
    listed = groups.withColumn("base", _share(F.lit(0), F.col("size"))).collect()
    groups = docs.sparkSession.createDataFrame([tuple(r)[:4] for r in listed], groups.schema)
    empty: dict[str, list[tuple[str, int]]] = defaultdict(list)
    for row in listed:
        empty[row.lang].append((row.source, row.base))

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("size")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item") \
        .join(_distances(shares.select("lang", "shard", "source", "term", "p"), dict(empty)), ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    whole = F.sum("n").over(Window.partitionBy("lang", "shard", "term"))
    marked = shares.withColumn("q", _share(whole, F.col("lang_size"))).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(
        marked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
