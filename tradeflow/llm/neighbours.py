"""Nearest neighbours of vectors by cosine, through a k-means tree.

A tree of cluster centres is fitted on a sample and every vector is filed under
a leaf.  A query walks the tree best bin first: a priority queue always opens
the nearest unopened node, so leaves come in order of promise.  How many
leaves a query visits is widened until the true neighbours of a calibration
set are found often enough.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.frames import read_table
from tradeflow.session import stage


@dataclass(frozen=True)
class Search:
    neighbours: int = 5
    sample: int = 20_000          # vectors the tree is fitted on
    branches: int = 8             # children of a node
    leaf: int = 100               # sampled vectors under a leaf
    calibration: int = 200        # vectors whose true neighbours are found by comparing with all
    recall: float = 0.97          # share of those that the visited leaves must hold
    block: int = 4096             # vectors of a leaf that one task compares at a time


@dataclass
class Tree:
    centres: list[np.ndarray] = field(default_factory=list)      # unit vectors
    children: list[list[int]] = field(default_factory=list)      # none for a leaf

    def add(self, x: np.ndarray, rule: Search, rng: np.random.RandomState) -> int:
        """Add a node over the unit vectors ``x`` and, below it, its clusters."""
        centre, node = x.mean(axis=0), len(self.centres)
        self.centres.append(centre / (np.linalg.norm(centre) or 1.0))
        self.children.append([])
        if len(x) > rule.leaf:
            means = x[rng.choice(len(x), rule.branches, replace=False)]
            for _ in range(12):
                near = np.argmax(x @ means.T, axis=1)
                means = np.array([x[near == k].sum(axis=0) if (near == k).any() else means[k] for k in range(len(means))])
                means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
            near = np.argmax(x @ means.T, axis=1)
            parts = [x[near == k] for k in range(len(means)) if (near == k).any()]
            if len(parts) > 1:                                   # equal vectors cannot be split
                self.children[node] = [self.add(p, rule, rng) for p in parts]
        return node

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: down the nearest child at every node."""
        at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving):
            moving = moving[[bool(self.children[n]) for n in at[moving]]]
            for node in np.unique(at[moving]):
                rows = moving[at[moving] == node]
                kids = np.array(self.children[node])
                at[rows] = kids[np.argmax(x[rows] @ np.array([self.centres[k] for k in kids]).T, axis=1)]
        return at

    def leaves(self, q: np.ndarray):
        """All leaves, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for k in self.children[node]:
                heapq.heappush(queue, (-float(q @ self.centres[k]), k))


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``x`` for each query, its own id left out; ties go to the smaller id.

    A matrix product picks the rows worth scoring.  Their scores are then summed row by row, so that
    equal vectors get exactly equal scores.
    """
    out = []
    lengths = np.sqrt((x * x).sum(axis=1))
    rough = (q / np.sqrt((q * q).sum(axis=1, keepdims=True))) @ (x / lengths[:, None]).T
    for i, own in enumerate(query_ids):
        r = np.where(ids == own, -np.inf, rough[i])
        least = np.partition(r, -k)[-k] if len(r) > k else -np.inf
        near = np.flatnonzero((r >= least - 1e-9) & (r > -np.inf))
        exact = (x[near] * q[i]).sum(axis=1) / (lengths[near] * np.sqrt((q[i] * q[i]).sum()))
        best = np.lexsort((ids[near], -exact))[:k]
        out += [(own, ids[near[b]], exact[b]) for b in best]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


FOUND = "query_id long, vec_id long, score double"


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, rule: Search = Search()) -> DataFrame:
    """query_id, rank, vec_id, score: the neighbours found for the rows of ``vectors`` where ``queries`` holds.

    ``vectors`` has vec_id and embedding.  Rows with a null id or a null, zero or non-finite vector take
    no part; a repeated id counts once.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", "embedding")
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rule.sample).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree()
    tree.add(_units(sample.embedding), rule, np.random.RandomState(7))

    def file(frames):
        for f in frames:
            if len(f):
                yield f.assign(leaf=tree.file(_units(f.embedding)))
    index = stage(usable.mapInPandas(file, "vec_id long, embedding array<float>, leaf long"), "vectors")
    sizes = {r.leaf: r["count"] for r in index.groupBy("leaf").count().collect()}        # one row for each leaf

    # True neighbours of the calibration vectors, and how many leaves a query must visit to meet them.
    trial = sample.head(rule.calibration)
    trial_ids, trial_x = trial.vec_id.to_numpy(), np.stack(trial.embedding.to_numpy()).astype(np.float64)

    def compare(frames):
        for f in frames:
            if len(f):
                near = nearest(f.vec_id.to_numpy(), np.stack(f.embedding.to_numpy()).astype(np.float64), trial_ids, trial_x, rule.neighbours)
                yield near.merge(f[["vec_id", "leaf"]], on="vec_id")
    true = _top(index.mapInPandas(compare, FOUND + ", leaf long"), rule.neighbours).select("query_id", "leaf").toPandas()
    units, place = _units(trial.embedding), {i: n for n, i in enumerate(trial_ids)}
    ranks = [{leaf: r for r, leaf in enumerate(tree.leaves(u), 1)} for u in units]
    needed = sorted(ranks[place[q]][leaf] for q, leaf in zip(true.query_id, true.leaf))
    visits = needed[int(np.ceil(rule.recall * len(needed))) - 1] if needed else len(sizes)

    blocks = {leaf: -(-n // rule.block) for leaf, n in sizes.items()}

    def visit(frames):
        for f in frames:
            rows = []
            for i, v, u in zip(f.vec_id, f.embedding, _units(f.embedding) if len(f) else []):
                held = 0
                for r, leaf in enumerate(tree.leaves(u), 1):
                    held += sizes.get(leaf, 0)
                    rows += [(i, v, leaf, b) for b in range(blocks.get(leaf, 0))]
                    if r >= visits and held > rule.neighbours:
                        break
            yield pd.DataFrame(rows, columns=["query_id", "query", "leaf", "block"])

    def search(group, asked):
        if group.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return nearest(group.vec_id.to_numpy(), np.stack(group.embedding.to_numpy()).astype(np.float64), asked.query_id.to_numpy(),
                       np.stack(asked["query"].to_numpy()).astype(np.float64), rule.neighbours)

    # A large leaf is dealt into blocks by id, each compared on its own.
    count = F.create_map(*[F.lit(int(x)) for kv in blocks.items() for x in kv])
    blocked = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), count[F.col("leaf")]))
    asked = index.where(queries).mapInPandas(visit, "query_id long, query array<float>, leaf long, block long")
    found = blocked.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInPandas(search, FOUND)
    return _top(found, rule.neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every fiftieth vector of a folder among all its vectors."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
