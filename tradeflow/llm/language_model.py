"""Stupid-backoff language model scores, computed as a join with n-gram counts.

The model is one table of counts over the same corpus whose documents are
scored: of all words, of the words that begin a pair, and of all word pairs.
It is partitioned by the n-grams' 64-bit hashes.  Texts meet it in blocks: a
block sends each of its distinct n-grams once, however often its texts repeat
them, and gets the counts back in the same order.  So the most common pair of
the language is one entry per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.llm.frames import read_table, return_memory
from tradeflow.session import stage

BACKOFF = 0.4            # weight of the single-word estimate where a pair is unseen
SEEN = 2                 # a pair counts as seen from this many occurrences on, so none vouches for itself alone

BLOCK = 1024             # texts of a block
LONG = 20_000            # characters from which on a text is a block of its own; both bound a block's memory
PART = 8_000_000         # characters of the corpus for each part of the count table; bounds a part's memory
CACHED = 500_000         # words whose hashes a task remembers

START = xxhash.xxh64_intdigest("\n")                 # stands before the first word; no word contains a line feed
PAIR, CONTEXT = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F      # odd factors that keep the kinds of n-grams apart


class _Hashes(dict):
    """The hash of every word asked for, the recent ones kept."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of_text(self, text: str | None) -> np.ndarray:
        """START and the hashes of a text's words."""
        words = (text or "").lower().split()
        out = np.empty(len(words) + 1, np.uint64)
        out[0], out[1:] = START, np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return out


def _ngrams(texts: list[np.ndarray]) -> np.ndarray:
    """0 for the empty n-gram, then the word, the context and the pair of every place of a block's texts."""
    joined = np.concatenate(texts)
    words = np.ones(len(joined), bool)
    words[np.cumsum([0, *map(len, texts[:-1])])] = False
    at = np.flatnonzero(words)
    word, previous = joined[at], joined[at - 1]
    return np.concatenate([np.zeros(1, np.uint64), word, previous * np.uint64(CONTEXT), previous * np.uint64(PAIR) + word])


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their equal-ranking bytes side by side, which Spark then compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _in_blocks(docs: DataFrame) -> DataFrame:
    """block, doc_id and text; blocks of long texts are negative."""
    row = F.monotonically_increasing_id()
    block = F.when(F.length("text") > LONG, -1 - row).otherwise(F.shiftright(row, BLOCK.bit_length() - 1))
    return docs.select(block.alias("block"), "doc_id", "text")


def _block_ngrams(parts: int):
    """Turns batches of (block, text) into the distinct n-grams of every block, dealt by hash to ``parts`` parts."""
    def deal(block: int, texts: list[np.ndarray]) -> pa.RecordBatch:
        ngrams = _ngrams(texts)
        distinct, times = np.unique(ngrams, return_counts=True)
        times[0] = len(ngrams) // 3                 # the empty n-gram counts all words
        part = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        slices = [slice(a, b) for a, b in zip(first, [*first[1:], len(part)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(part[first]), pa.array([block] * len(first), pa.int64()),
             pa.array([_pack(np.diff(distinct[s], prepend=np.uint64(0))) for s in slices], pa.binary()),
             pa.array([_pack(times[s].astype(np.int64)) for s in slices], pa.binary())],
            names=["part", "block", "steps", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        hashes, current, texts = _Hashes(), None, []
        for batch in batches:
            for block, text in zip(batch.column("block").to_pylist(), batch.column("text")):
                words = hashes.of_text(text.as_py())
                if block < 0:
                    yield deal(block, [words])
                    continue
                if block != current and texts:
                    yield deal(current, texts)
                    texts = []
                current = block
                texts.append(words)
        if texts:
            yield deal(current, texts)
    return run


def _count_part(table: pa.Table) -> pa.Table:
    """Add up one part of the count table and answer every block with the counts of its n-grams, in its order."""
    return_memory()
    ngrams = [np.cumsum(_unpack(s, np.uint64), dtype=np.uint64) for s in table.column("steps").to_pylist()]
    times = np.concatenate([_unpack(t, np.int64) for t in table.column("times").to_pylist()])
    _, place = np.unique(np.concatenate(ngrams), return_inverse=True)
    total = np.bincount(place, times).astype(np.int64)[place]
    counts = [_pack(c) for c in np.split(total, np.cumsum([len(n) for n in ngrams])[:-1])]
    return pa.table([table.column("block"), table.column("part"), pa.array(counts, pa.binary())], names=["block", "part", "counts"])


def _score_block(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """doc_id, n_words and score for the texts of one block, from the counts of its n-grams."""
    return_memory()
    hashes = _Hashes()
    texts = [hashes.of_text(t.as_py()) for t in docs.column("text")]
    _, place = np.unique(_ngrams(texts), return_inverse=True)
    n = np.concatenate([_unpack(c, np.int64) for c in counts.sort_by("part").column("counts").to_pylist()])[place]
    word, context, pair = np.split(n[1:], 3)
    log = np.log(np.where(pair >= SEEN, pair / context, BACKOFF * word / max(1, n[0])))
    n_words = np.array([len(t) - 1 for t in texts])
    sums = np.bincount(np.repeat(np.arange(len(texts)), n_words), log, len(texts))
    score = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
    return pa.table([docs.column("doc_id"), pa.array(n_words, pa.int64()), score], names=["doc_id", "n_words", "score"])


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and score (mean natural logarithm per word) for every row of ``docs`` (doc_id, text).

    Words are runs without white space, in lower case.  Higher means closer to the corpus.  Null texts
    and those without words have 0 words and score null; repeated rows count, and return, as often as
    they stand there; an empty table gives an empty result; further columns are ignored.  Texts of any
    length count in full.  ``docs`` is read more than once and must give its rows in the same order each
    time, as a stored table does.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = _in_blocks(docs)
    ngrams = blocks.select("block", "text").mapInArrow(
        _block_ngrams(1 + size // PART), "part long, block long, steps binary, times binary")
    counts = stage(ngrams.groupBy("part").applyInArrow(_count_part, "block long, part long, counts binary"), "ngram-counts")
    result = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_words long, score double").fields])
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_score_block, result)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all documents of a folder."""
    return score_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
