"""Document quality by co-training two classifiers.

One classifier sees only the text, the other only metadata: where a document
comes from, its language, its length and layout.  Each labels the unlabelled
documents it is most sure of for the other, over several rounds.  Both are
then calibrated on labelled rows that neither learned from, and their
calibrated log-odds together score every document.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import map_texts, read_table
from tradeflow.llm.toxicity import fit_logistic, held_out

METADATA = ["source", "lang"]
SLOTS = 32                    # hashed values of a metadata column
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class CoTraining:
    max_labelled: int = 10_000       # rows chosen by a hash of their id
    max_unlabelled: int = 10_000
    rounds: int = 4
    exchanged: float = 0.1           # share of the unlabelled rows that each view labels in a round
    sure: float = 0.9                # least probability of a label passed on


def text_view(text: str | None) -> list[float]:
    """What the words say: how varied and how word-like they are, and how often they repeat."""
    words = (text or "").split()
    if not words:
        return [1.0] + [0.0] * 7
    n, distinct = len(words), set(words)
    longest = sorted(map(len, distinct), reverse=True)
    plain = sum(map(str.isalpha, distinct)) / len(distinct)
    follows = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return [0.0, len(distinct) / n, np.log1p(len(distinct)) / np.log1p(n), plain, follows,
            sum(longest) / len(longest) / 10, min(longest[0], 100) / 100, sum(map(str.isupper, distinct)) / len(distinct)]


def metadata_view(text: str | None, values: tuple) -> list[float]:
    """What the record says: origin, language, length, lines, and the kinds of characters."""
    text = text or ""
    n = max(1, len(text))
    letters = sum(map(len, LETTERS.findall(text))) / n
    lines = text.count("\n") + 1
    out = [np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(n / lines) / 10, letters, letters * letters, text.count(" ") / n]
    for v in values:
        slots = [0.0] * SLOTS
        if v is not None:
            slots[zlib.crc32(str(v).encode()) % SLOTS] = 1.0
        out += slots
    return out


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(w[0] + x @ w[1:], -30, 30)


def co_train(views: list[np.ndarray], y: np.ndarray, free: list[np.ndarray], rule: CoTraining) -> np.ndarray:
    """Weights of both views, calibration included, as one vector (intercept first).

    ``views`` and ``free`` hold the two feature matrices of labelled and unlabelled rows.
    """
    calibration = np.arange(len(y)) % 4 == 0
    known = [(v[~calibration], y[~calibration]) for v in views]
    left = np.arange(len(free[0]))
    for _ in range(rule.rounds):
        weights = [fit_logistic(x, t) for x, t in known]
        taken = np.zeros(len(free[0]), bool)
        for i in (0, 1):
            p = 1 / (1 + np.exp(-_predict(free[i][left], weights[i])))
            sure = np.maximum(p, 1 - p)
            best = np.argsort(-sure, kind="stable")[:int(rule.exchanged * len(free[0]))]
            best = best[sure[best] >= rule.sure]
            other, (x, t) = 1 - i, known[1 - i]
            known[other] = np.vstack([x, free[other][left[best]]]), np.append(t, p[best] >= 0.5)
            taken[left[best]] = True
        left = left[~taken[left]]
    weights = [fit_logistic(x, t) for x, t in known]
    odds = np.column_stack([_predict(v[calibration], w) for v, w in zip(views, weights)])
    mix = fit_logistic(odds, y[calibration])
    return np.concatenate([[mix[0] + mix[1] * weights[0][0] + mix[2] * weights[1][0]], mix[1] * weights[0][1:], mix[2] * weights[1][1:]])


def _measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns doc, text_x and metadata_x for every row of ``docs`` (doc_id, text, source, lang)."""
    def start():
        return lambda texts: [[text_view(t) for t in texts], [metadata_view(t, ()) for t in texts]]
    return map_texts(docs, [*keep, *[c for c in METADATA if c not in keep]], "text_x array<double>, metadata_x array<double>", start)


def _slots(values: list) -> list[float]:
    return metadata_view(None, tuple(values))[6:]


def score_quality(docs: DataFrame, labels: DataFrame, rule: CoTraining = CoTraining()) -> DataFrame:
    """doc_id, held_out, score (probability of good quality) and predicted for every row of ``docs``.

    ``labels`` (doc_id, quality) of the held-out fifth are never used.  Null texts count as empty and
    null metadata as unknown; with fewer than 8 labelled rows every score is 0.5.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.max_labelled))
    free = (docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").where("doc_id is not null")
            .select("doc_id", F.lit(None).cast("int").alias("quality")).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.max_unlabelled))
    sample = docs.select("doc_id", "text", *METADATA).join(F.broadcast(known.union(free)), "doc_id")
    rows = _measured(sample, ["quality"]).orderBy(F.xxhash64("doc", "text_x")).collect()      # bounded by the two limits
    y = np.array([np.nan if r.doc.quality is None else r.doc.quality for r in rows], float)
    labelled = ~np.isnan(y)
    if labelled.sum() < 8:
        weights = np.zeros(1 + len(text_view(None)) + len(metadata_view(None, (None,) * len(METADATA))))
    else:
        x = [np.array([r.text_x for r in rows]), np.array([r.metadata_x + _slots([r.doc[c] for c in METADATA]) for r in rows])]
        weights = co_train([v[labelled] for v in x], y[labelled], [v[~labelled] for v in x], rule)

    def start():
        cut = 1 + len(text_view(None))
        own, shared = weights[1:cut], weights[cut:cut + 6]
        return lambda texts: [[float(weights[0] + np.dot(text_view(t), own) + np.dot(metadata_view(t, ()), shared)) for t in texts]]

    # The weight of a source or language is looked up per value, in the same slots as in training.
    odds = F.col("odds")
    for k, c in enumerate(METADATA):
        table = F.array(*[F.lit(float(w)) for w in weights[len(weights) - SLOTS * (len(METADATA) - k):][:SLOTS]])
        odds = odds + F.coalesce(F.get(table, (F.crc32(F.col(f"doc.{c}").cast("string")) % SLOTS).cast("int")), F.lit(0.0))
    score = 1 / (1 + F.exp(-odds))
    return map_texts(docs, ["doc_id", *METADATA], "odds double", start).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
