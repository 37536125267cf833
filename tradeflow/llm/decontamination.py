"""Benchmark items in training documents, edited copies included.

Three-word sequences of the benchmark are looked for in all documents.  Each
one that a text shares with an item is a seed, however frequent it is, since an
edited copy may keep only frequent ones.  A Smith-Waterman alignment of the
words around the seeds scores each pair, so that changed, missing or added
words lower the score instead of hiding the copy.  Items of one or two words
are looked for as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import map_texts, read_table
from tradeflow.operators.joins import small_side
from tradeflow.session import stage

WORDS = re.compile(r"[^\W_]+")
GRAM = 3                      # words of a seed
MATCH, CHANGE, GAP = 2, -1, -1
ITEMS_AT_ONCE = 50_000        # benchmark items whose sequences the tasks hold at a time


@dataclass(frozen=True)
class Contamination:
    """When a passage counts as a copy of a benchmark item."""

    min_score: float = 0.6        # share of the alignment score of an exact copy


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences, as a share of the score of an exact copy of ``item``."""
    if not len(item) or not len(passage):
        return 0.0
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, CHANGE))
        row = np.maximum.accumulate(new + slope) - slope          # words that only the passage has
        best = max(best, row.max())
    return best / (MATCH * len(item))


def best_copy(item: np.ndarray, text: np.ndarray, seeds: list[int], min_score: float) -> float:
    """The best score of ``item`` around its ``seeds`` (ascending places in ``text``), 0 if none reaches ``min_score``."""
    n, best, done = len(item), 0.0, 0
    for seed in seeds:
        if seed < done:          # a text can hold an item several times
            continue
        done = seed + n
        part = text[max(0, seed - n):seed + 2 * n]
        if np.isin(item, part).sum() >= max(min_score, best) * n:      # no score is above the share of words present
            best = max(best, align(item, part))
    return best if best >= min_score else 0.0


def _copies(items: dict[int, tuple[str, ...]], min_score: float):
    """Finds the items that a text holds, and their scores."""
    def start():
        numbers = {w: n for n, w in enumerate(sorted({w for ws in items.values() for w in ws}), 1)}
        order = list(items)
        coded = [np.array([numbers[w] for w in items[i]]) for i in order]
        every, length = np.concatenate(coded), np.array([len(c) for c in coded])
        begin = np.cumsum(length) - length
        holders: dict[tuple[str, ...], list[int]] = {}
        for i, name in enumerate(order):
            ws = items[name]
            for g in {ws[k:k + GRAM] for k in range(max(1, len(ws) - GRAM + 1))}:         # an item of fewer words is one sequence
                holders.setdefault(g, []).append(i)
        holders = {g: np.array(h) for g, h in holders.items()}
        first, sizes = {g[0] for g in holders}, sorted({len(g) for g in holders})
        present = np.zeros(len(numbers) + 1, bool)

        def pairs(whole: np.ndarray, shared: dict[tuple[str, ...], list[int]]) -> dict[int, list[int]]:
            """Items that the text may hold, and the places of the sequences they share.

            A phrase may stand in very many items.  No score is above the share of an item's words that the
            text has at all, and one pass over all items' words tells it, so only real candidates are looked at singly.
            """
            present[whole] = True
            present[0] = False
            able = np.add.reduceat(present[every], begin, dtype=np.int64) >= min_score * length
            present[whole] = False
            seeds: dict[int, list[int]] = {}
            for g, places in shared.items():
                for i in holders[g][able[holders[g]]].tolist():
                    seeds.setdefault(i, []).extend(places)
            return seeds

        def of(texts: list) -> list:
            out = []
            for text in texts:
                words, shared = words_of(text), {}
                for k, w in enumerate(words):
                    if w in first:
                        for n in sizes:
                            g = tuple(words[k:k + n])
                            if g in holders and len(g) == n:
                                shared.setdefault(g, []).append(k)
                found = []
                if shared:
                    whole = np.array([numbers.get(w, 0) for w in words])
                    scores = {i: best_copy(coded[i], whole, sorted(at), min_score) for i, at in pairs(whole, shared).items()}
                    found = [{"item": order[i], "score": float(s)} for i, s in scores.items() if s]
                out.append(found)
            return [out]
        return of
    return start


def _find(docs: DataFrame, items: dict[int, tuple[str, ...]], rule: Contamination) -> DataFrame:
    """Copies of one block of items (number to words) in all documents."""
    return (map_texts(docs, ["doc_id"], "copies array<struct<item:long,score:double>>", _copies(items, rule.min_score))
            .select("doc.doc_id", F.explode("copies").alias("copy")).select("doc_id", "copy.*"))


def find_copies(docs: DataFrame, benchmark: DataFrame, rule: Contamination = Contamination()) -> DataFrame:
    """Copies of ``benchmark`` (item_id, text) items in ``docs`` (doc_id, text): doc_id, item_id, score.

    One row for each document and item, with the best score; rows with the same doc_id count as one document.
    Null and empty texts have no copies, equal items are found alike, and texts are searched whole.  The benchmark is a query set: it is taken in blocks of bounded size,
    each against all documents.
    """
    texts = benchmark.where("item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    result, block = None, []
    out = lambda: _find(docs, {n: w for n, (_, w) in enumerate(block)}, rule).join(
        F.broadcast(docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], "item long, item_id long")), "item")
    for item in texts.toLocalIterator():
        if words := tuple(words_of(item.text)):
            block.append((item.item_id, words))
        if len(block) == ITEMS_AT_ONCE:
            result, block = out() if result is None else result.union(out()), []
    if block or result is None:
        if not block:
            return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
        result = out() if result is None else result.union(out())
    return result.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, rule: Contamination = Contamination()) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item; rows with a null id are kept only if clean too."""
    dirty = stage(find_copies(docs.select("doc_id", "text"), benchmark, rule).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(dirty, 2_000_000), docs.doc_id.eqNullSafe(dirty.doc_id), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items copied in the documents of a folder."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text"),
                       read_table(spark, folder, "benchmark"))
