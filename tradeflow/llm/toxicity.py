"""Toxicity scores from a learned lexicon, misspellings and context included.

Terms that mark toxic texts (whole words, and stems that take many endings)
are learned from labelled rows.  Every text is then searched for them with one
edit allowed; a window around each hit tells quotation from abuse, and a
logistic regression turns the hits into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import map_texts, read_table
from tradeflow.llm.fuzzy import EXACT, FUZZY, STEM, FuzzyTrie

WORDS = re.compile(r"\w+")
STEM_LETTERS = range(4, 9)
QUOTES = set("\"“”„«»‹›")
# Words that report what somebody else said.
REPORTING = {"said", "says", "wrote", "writes", "called", "quote", "quoted", "word", "term", "dijo", "escribió",
             "dit", "écrit", "sagte", "schrieb"}
WINDOW = 40           # characters on either side of a hit
FEATURES = 6
KNOWN_WORDS = 300_000  # words whose lookup a task remembers at a time


@dataclass(frozen=True)
class Training:
    """What the model may learn from."""

    max_rows: int = 20_000       # labelled rows, chosen by a hash of their id
    max_terms: int = 2_000       # lexicon entries, those in the most toxic texts first
    min_texts: int = 5           # toxic texts that hold a term
    min_precision: float = 0.8   # share of toxic texts among those that hold it


@dataclass(frozen=True)
class ToxicityModel:
    words: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[float, ...]   # intercept first
    forms: tuple[str, ...] = ()  # frequent words that begin with a stem, to know their misspellings

    def scorer(self):
        """A function from texts to probabilities, for one task."""
        features = feature_function(self.words, self.stems, self.forms)
        weights = np.array(self.weights)

        def score(texts: list) -> list:
            x = np.array([features(t) for t in texts]).reshape(len(texts), FEATURES)
            return [1 / (1 + np.exp(-(weights[0] + x @ weights[1:])))]
        return score


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, chosen by checksum, never used for learning; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _abuse(text: str, start: int, end: int) -> float:
    """How likely the words around a hit make it abuse (1) rather than quotation (0)."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    opened = any(c in QUOTES for c in before.rpartition("\n")[2])
    closed = any(c in QUOTES for c in after.partition("\n")[0])
    reported = not REPORTING.isdisjoint(WORDS.findall(before))
    return 1.0 - (0.6 if opened and closed else 0.0) - (0.4 if reported else 0.0)


def feature_function(words: tuple[str, ...], stems: tuple[str, ...], forms: tuple[str, ...] = ()):
    """A function from a text to its FEATURES numbers; all 0 for a text without hits."""
    trie, known = FuzzyTrie(words + forms, stems), {}

    def features(text: str | None) -> list[float]:
        text = (text or "").lower()
        found = {}
        for w in set(WORDS.findall(text)):
            if w not in known:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[w] = trie.find(w)
            if known[w]:
                found[w] = known[w]
        if not found:
            return [0.0] * FEATURES
        hits, quoted, n = [0.0, 0.0, 0.0], 0.0, 0
        for m in WORDS.finditer(text):
            n += 1
            if m[0] in found:
                abuse = _abuse(text, m.start(), m.end())
                hits[found[m[0]][1]] += abuse
                quoted += 1 - abuse
        terms = len({t for t, kind in found.values() if kind != FUZZY})
        return [*np.log1p([hits[EXACT], hits[FUZZY], hits[STEM], quoted, terms, 300 * (hits[EXACT] + hits[STEM]) / n])]
    return features


def _term_counts():
    """For each batch of labelled texts: every word and stem, and how many toxic and other texts hold it."""
    def count(frames):
        for frame in frames:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(frame.text, frame.toxic):
                words = set(WORDS.findall((text or "").lower()))
                for t in words | {w[:k] + "*" for w in words for k in STEM_LETTERS if len(w) >= k}:
                    counts.setdefault(t, [0, 0])[toxic] += 1
            if counts:
                import pandas as pd
                yield pd.DataFrame([(t, *n) for t, n in counts.items()], columns=["term", "other", "toxic"])
    return count


def choose_terms(rows: list[tuple[str, int, int]], rule: Training) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Split marking terms into whole words and stems: (term, other texts, toxic texts) rows to a lexicon.

    A stem that nearly always continues the same way gives way to the longer one or the word.
    """
    good = {t: pos for t, neg, pos in rows if pos >= rule.min_texts and pos / (pos + neg + 1) >= rule.min_precision}
    longer: dict[str, int] = {}
    for t, pos in good.items():
        base = t.rstrip("*")
        for k in STEM_LETTERS:
            if k < len(base) or (k == len(base) and t[-1] != "*"):
                longer[base[:k] + "*"] = max(longer.get(base[:k] + "*", 0), pos)
    chosen: set[str] = set()
    for t, pos in sorted(good.items(), key=lambda x: (len(x[0].rstrip("*")), x[0])):
        base = t.rstrip("*")
        if longer.get(t, 0) >= 0.8 * pos or any(base[:k] + "*" in chosen for k in STEM_LETTERS if k <= len(base)):
            continue
        chosen.add(t)
    top = sorted(chosen, key=lambda t: (-good[t], t))[:rule.max_terms]
    return tuple(t for t in top if t[-1] != "*"), tuple(t[:-1] for t in top if t[-1] == "*")


def stem_forms(rows: list[tuple[str, int, int]], stems: tuple[str, ...]) -> tuple[str, ...]:
    """The whole words among marking terms that begin with a chosen stem."""
    known = set(stems)
    return tuple(t for t, _, _ in rows if t[-1] != "*" and any(t[:k] in known for k in STEM_LETTERS))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of an L2-penalised logistic regression, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, rule: Training = Training()) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) outside the held-out fifth, at most ``rule.max_rows`` of them.

    Without labelled texts of both kinds every score is 0 or the share of toxic ones.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = (sample.mapInPandas(_term_counts(), "term string, other long, toxic long")
              .groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") >= rule.min_texts)
                     & (F.col("toxic") / (F.col("toxic") + F.col("other") + 1) >= rule.min_precision))
              .orderBy(F.desc("toxic"), "term").limit(20 * rule.max_terms))
    rows = [tuple(r) for r in counts.collect()]
    words, stems = choose_terms(rows, rule)
    forms = stem_forms(rows, stems)

    def measure(frames):
        import pandas as pd
        features = feature_function(words, stems, forms)
        for frame in frames:
            yield pd.DataFrame({"x": [features(t) for t in frame.text], "toxic": frame.toxic})
    measured = sample.mapInPandas(measure, "x array<double>, toxic int").toPandas()    # max_rows rows of six numbers
    if measured.empty:
        return ToxicityModel((), (), (-30.0,) + (0.0,) * FEATURES)
    weights = fit_logistic(np.array(measured.x.tolist()), measured.toxic.to_numpy(float))
    return ToxicityModel(words, stems, tuple(map(float, weights)), forms)


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Columns doc (struct of ``keep``) and score, a probability for every row; null texts count as empty."""
    return map_texts(docs, keep, "score double", model.scorer)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5."""
    return score_texts(docs, train(docs, labels), docs.columns).where("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder: doc_id, held_out, score and predicted (1 from 0.5 on)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
