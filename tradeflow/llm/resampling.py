"""Importance resampling: draw the documents that look most like a target collection.

Words and word pairs are hashed into buckets by their CRC-32.  Counts per bucket over the documents
and over the target texts give each bucket a gain, the logarithm of how much more frequent it is in
the target.  A document's weight is the mean gain of its features.  Adding reproducible Gumbel noise
to the weights and keeping the highest sums draws documents without replacement, with chances in
proportion to the exponential of their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.crc import word_checksums
from tradeflow.llm.frames import read_table, return_memory
from tradeflow.llm.ordering import numbered
from tradeflow.session import stage

BUCKETS = 10_000
SCALE = 1_000            # weights and scores are whole thousandths
MIN_WORDS = 20           # shorter documents are never drawn

# Lower-case byte of every byte that belongs to a word (0-9, A-Z, a-z, all beyond ASCII), else 0.
LOWER = np.array([b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], "u1")


def text_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all word pairs of a column of texts, and the words' number per text.

    Pairs stand at the place of their first word; the last word of a text has the bucket ``buckets``,
    which holds no feature.
    """
    texts = pa.array(texts.cast(pa.large_string()).fill_null(""))
    at = np.frombuffer(texts.buffers()[1], "<i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[at[0]:at[-1]]
    at = at - at[0]
    lower = LOWER[data]
    inside = lower != 0
    begins = np.append(inside, False)
    begins[1:-1] &= ~inside[:-1]
    begins[at] = np.append(inside, False)[at]        # words do not run from one text into the next
    start = np.flatnonzero(begins)
    words = lower[inside]
    # Without the gaps, a word ends where the next one starts.
    place = (np.cumsum(inside) - 1)[start] if len(start) else start
    single, pair = word_checksums(words, np.diff(np.append(place, len(words))))
    bounds = np.searchsorted(start, at)
    pairs = np.full(len(start), buckets)
    pairs[:-1] = pair % buckets
    last = bounds[1:][np.diff(bounds) > 0] - 1
    pairs[last] = buckets
    return single % buckets, pairs, np.diff(bounds)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """bucket and n: how many words and word pairs of all texts fall into each bucket (none: no row)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        n = np.zeros(buckets + 1, "i8")
        for batch in batches:
            single, pairs, _ = text_buckets(batch.column("text"), buckets)
            n += np.bincount(single, minlength=buckets + 1) + np.bincount(pairs, minlength=buckets + 1)
        used = np.flatnonzero(n[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used], pa.int64())], names=["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket in thousandths: the logarithm of its share in ``target`` over its share in ``docs``."""
    counts = [dict(bucket_counts(t, buckets).collect()) for t in (target, docs)]        # at most one row per bucket
    (t, s), (all_t, all_s) = counts, (sum(c.values()) for c in counts)
    ratios = [(t.get(b, 0) + 1.0) * (all_s + buckets) / ((s.get(b, 0) + 1.0) * (all_t + buckets)) for b in range(buckets)]
    return np.append(np.floor(SCALE * np.log(ratios)), 0).astype("i8")


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features and weight (floored mean gain in thousandths) for every row of ``docs``.

    ``docs`` has doc_id and text, ``target`` has text.  Null and wordless texts have no features and weight 0.
    """
    gains = bucket_gains(docs, target, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            single, pairs, n_words = text_buckets(batch.column("text"), buckets)
            total = np.append(0, np.cumsum(gains[single] + gains[pairs]))
            end = np.cumsum(n_words)
            features = np.maximum(2 * n_words - 1, 0)
            weight = (total[end] - total[end - n_words]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, features, weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with its weight, score and, if drawn, its rank from 1 (else null).

    ``percent`` of the documents with at least ``min_words`` words are drawn.  The noise depends on
    ``seed`` and doc_id alone, so a draw can be repeated, and ties go to the smaller doc_id.  Rows with
    the same doc_id share their noise and count one by one; a null doc_id counts as an empty one and comes
    last in ties.  Columns: doc_id, n_words, n_features, weight, score, rank.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-float(SCALE) * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))
    scored = stage(importance_weights(docs, target, buckets).withColumn("score", F.col("weight") + noise)
                   .withColumn("long_enough", F.col("n_words") >= min_words), "weights")
    drawn = scored.where("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    return numbered(scored, order).select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; doc_id must be unique."""
    ids = resample(docs, target, percent, seed).where("rank is not null").select("doc_id")
    return docs.join(ids, "doc_id", "left_semi")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of a folder's documents by their likeness to its benchmark texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
