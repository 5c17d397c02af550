"""Pack tokenised documents into fixed-length sequences with a controlled mixture of sources.

Each source is a queue of documents, cut into quanta of tokens. Deficit round-robin always
serves the source that is furthest behind its target share. That order needs no sequential
pass: a quantum is served when its source has been given the share ``tokens before it /
target weight``, so sorting all quanta by that number gives the round-robin order, and the
deficits carry over from window to window and from partition to partition by themselves. A
running total of lengths in that order then says where each quantum lies.

By default the weights are the sources' own token counts: every window has the corpus mixture
and all queues run dry together. With other weights, sources that run dry leave their share to
the rest; every document is packed in any case.

Defined results: a null or empty text is a document of just the end id; a null source is a
source of its own; rows with null or repeated ids are packed like any other. Only the very last
sequence can be shorter than the window.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import slices
from stockyard.operators.numbering import running_total
from stockyard.session import checkpoint_subdir

WINDOW = 2048
QUANTUM = 512
END_ID = 1
_CACHED_WORDS = 300_000
_ENCODED_AT_ONCE = 20_000
_BETWEEN = " \0 "
_MARKS = ".,"
_PLAIN_WORD = re.compile("[a-z\xdf-\xf6\xf8-\xff]+[.,]?")
# Byte-level models write bytes as letters: printable ones stand for themselves, the others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512)))


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins characters across a blank.

    Such a tokenizer gives each blank-separated piece the same ids everywhere, so each
    distinct piece is encoded once and texts are put together from a table of ids. The
    table is emptied when it holds ``_CACHED_WORDS`` pieces. Where the tokenizer's normalizer
    does no more to Latin-1 text than put it in lower case, such text is lower-cased here and
    skips the normalizer. Plain words, with a full stop or comma at most, go straight to the
    tokenizer's model where that gives the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizers = {True: self.tokenizer.normalizer, False: normalizers.Sequence([])}
        self.normalizes = True
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        sample = " ".join(f"{c} x{c}y {c}{c}" for c in map(chr, range(256)))
        self.only_lowers = np.array_equal(self._ids(sample), self._ids(sample.lower(), normalize=False))
        words = [c + m for c in "aqz\xdf\xe9\xff" for m in ("", ".", ",")] + ["caf\xe9", "na\xefve.", "stra\xdfe,", "hello"]
        self.direct = False
        self._reset()
        expected = [i.tolist() for i in self.encode(words)]
        self.direct = True
        self._reset()
        self.direct = self.only_lowers and [i.tolist() for i in self.encode(words)] == expected
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self._store([""], np.zeros(1, np.int64), self.ids)
        if self.direct:
            self._learn_bare([*_MARKS])

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))

    def _newest(self, known: int) -> list[str]:
        """The pieces numbered from ``known`` on."""
        return list(islice(reversed(self.codes), len(self.codes) - known))

    def _lowered(self, text: str) -> str | None:
        """The text in lower case if it can skip the normalizer; special tokens count only as they are written."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        low = text.lower()
        return low if self.only_lowers and not any(s in low for s in self.special) else None

    def _learn(self, pieces: list[str]) -> None:
        if self.direct:
            plain = list(map(_PLAIN_WORD.fullmatch, pieces))
            self._learn_plain(list(compress(pieces, plain)))
            pieces = [p for p, match in zip(pieces, plain) if match is None]
        for begin in range(0, len(pieces), _ENCODED_AT_ONCE):
            some = pieces[begin:begin + _ENCODED_AT_ONCE]
            lowered = [self._lowered(p) for p in some]
            self._add([p for p, low in zip(some, lowered) if low is not None], [low for low in lowered if low is not None],
                      normalize=False)
            odd = [p for p, low in zip(some, lowered) if low is None]
            self._add(odd, odd, normalize=True)

    def _learn_plain(self, pieces: list[str]) -> None:
        """Words of small Latin-1 letters; one with a mark behind it has the ids of the bare word and of the mark."""
        marked, known = [p for p in pieces if p[-1] in _MARKS], len(self.codes)
        parts = self._numbers([part for p in marked for part in (p[:-1], p[-1])])
        self._learn_bare([p for p in pieces if p[-1] not in _MARKS] + self._newest(known))
        self._store(marked, self.sizes[parts].reshape(-1, 2).sum(1), self._gathered(parts))

    def _learn_bare(self, pieces: list[str]) -> None:
        tokenize, sizes, ids = self.tokenizer.model.tokenize, [], []
        for p in pieces:
            tokens = tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(_BYTE_LETTERS))
            sizes.append(len(tokens))
            ids += [t.id for t in tokens]
        self._store(pieces, np.array(sizes, np.int64), np.array(ids, np.uint32))

    def _gathered(self, codes: np.ndarray) -> np.ndarray:
        """The ids of known pieces, one after the other."""
        sizes = self.sizes[codes]
        begins = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[codes] - begins, sizes) + np.arange(sizes.sum())]

    def _store(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        numbers = self._numbers(pieces)
        more = np.zeros(len(self.codes) - len(self.sizes), np.int64)
        self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        self.starts[numbers], self.sizes[numbers] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.concatenate([self.ids, ids])

    def _add(self, pieces: list[str], texts: list[str], normalize: bool) -> None:
        """Encode new pieces in one text, a NUL between each two; one by one where a piece holds a NUL itself."""
        if not pieces:
            return
        ids = self._ids(_BETWEEN.join(texts), normalize)
        mark = self._ids("\0", normalize)
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(ends) == len(pieces) - 1:
            sizes = np.diff(ends, prepend=-1, append=len(ids)) - 1
            ids = np.delete(ids, ends)
        else:
            encoded = [self._ids(t, normalize) for t in texts]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids = np.concatenate([self.ids[:0], *encoded])
        self._store(pieces, sizes, ids)

    def _ids(self, text: str, normalize: bool = True) -> np.ndarray:
        if self.normalizes != normalize:
            self.tokenizer.normalizer, self.normalizes = self.normalizers[normalize], normalize
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lowered = [self._lowered(t) for t in texts]  # fewer distinct pieces
        texts = [t if low is None else low for t, low in zip(texts, lowered)]
        words = " ".join(texts).replace("\n", " ").split(" ")
        if len(self.codes) > _CACHED_WORDS:
            self._reset()
        known = len(self.codes)
        codes = self._numbers(words)
        self._learn(self._newest(known))
        ends, ids = np.cumsum(self.sizes[codes]), self._gathered(codes)
        cuts = np.cumsum([t.count(" ") + t.count("\n") + 1 for t in texts])
        return np.split(ids, ends[cuts - 1][:-1]) if texts else []


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc``, ``doc_id``, ``source``, ``n_tokens`` and compressed ``ids`` of each document, stored once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)  # freed with the task: workers are reused
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part, texts in slices(batch):
                ids = [np.append(i, np.uint32(end_id)) for i in encoder.encode(
                    [t.decode("utf-8", "replace") for t in texts])]
                small = [i.astype("<u2") if i.max() < 1 << 16 else i.astype("<u4") for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.itemsize for i in small], pa.int32()),
                     pa.array([packer.compress(i.tobytes()) for i in small], pa.binary())],
                    names=["doc_id", "source", "n_tokens", "width", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text")
    stored = checkpoint_subdir(docs.sparkSession, f"tokens-{uuid.uuid4().hex}")
    rows.mapInArrow(run, "doc_id bigint, source string, n_tokens bigint, width int, ids binary") \
        .withColumn("doc", F.monotonically_increasing_id()) \
        .write.option("compression", "uncompressed").parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def round_robin(sizes: DataFrame, weights: dict | None = None, quantum: int = QUANTUM) -> DataFrame:
    """Place every quantum of every document in the packed stream: ``doc, start, length, place``.

    ``sizes`` has ``doc, source, n_tokens``. ``place`` is the number of tokens before the quantum.
    """
    queued = running_total(sizes.withColumn("queue", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))),
                           [F.col("doc")], ["queue"], weight="n_tokens", out="upto", nullable_groups=False)
    if weights is None:
        share = sizes.groupBy(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("queue")) \
            .agg(F.sum("n_tokens").cast("double").alias("share"))
        queued = queued.join(share, "queue")
    else:
        share = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (f"s{k}" if k is not None else "", float(v))])
        queued = queued.withColumn("share", F.coalesce(share[F.col("queue")], F.lit(min(weights.values()) * 1.0)))
    quanta = queued.select("doc", "queue", "n_tokens", "share", (F.col("upto") - F.col("n_tokens")).alias("before"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_tokens") - 1,
                                                F.lit(quantum).cast("bigint"))).alias("start"))
    timed = quanta.select("doc", "queue", "start", F.least(F.lit(quantum), F.col("n_tokens") - F.col("start"))
                          .cast("bigint").alias("length"), ((F.col("before") + F.col("start")) / F.col("share")).alias("served"))
    placed = running_total(timed, [F.col("served"), F.col("queue"), F.col("doc"), F.col("start")], weight="length",
                           out="upto")
    return placed.select("doc", "start", "length", (F.col("upto") - F.col("length")).alias("place"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW,
                   weights: dict | None = None, quantum: int = QUANTUM) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    Returns ``doc_id, source, start, length, doc_tokens, sequence_id, offset`` and ``ids``, the
    piece's token ids as little-endian unsigned 32-bit integers.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = tokenize(docs, path)
    quanta = round_robin(tokens.select("doc", "source", "n_tokens"), weights, quantum)
    places = quanta.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "length", "place"))).alias("at"))
    placed = places.select("doc", F.col("at.start").alias("starts"), F.col("at.length").alias("lengths"),
                           F.col("at.place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                yield _pieces(batch.slice(begin, 2000).to_pydict(), window, opener)

    return tokens.drop("n_tokens").join(placed, "doc").drop("doc").mapInArrow(
        cut, "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, ids binary")


def _pieces(rows: dict, window: int, opener: zstandard.ZstdDecompressor) -> pa.RecordBatch:
    out: dict[str, list] = {k: [] for k in ("doc_id", "source", "start", "length", "doc_tokens", "sequence_id",
                                            "offset", "ids")}
    for i, blob in enumerate(rows["ids"]):
        ids = np.frombuffer(opener.decompress(blob), f"<u{rows['width'][i]}").astype("<u4")
        starts, lengths, places = rows["starts"][i], rows["lengths"][i], rows["places"][i]
        k = 0
        while k < len(starts):
            start, place, size = starts[k], places[k], lengths[k]
            while k + 1 < len(starts) and places[k + 1] == place + size:  # served one after the other
                k += 1
                size += lengths[k]
            k += 1
            while size:
                take = min(size, window - place % window)
                for name, value in zip(out, (rows["doc_id"][i], rows["source"][i], start, take, len(ids), place // window,
                                             place % window, ids[start:start + take].tobytes())):
                    out[name].append(value)
                start, place, size = start + take, place + take, size - take
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))
