"""Near-duplicate documents with an LSH forest.

Each text becomes its set of five-word shingles and a MinHash signature.
Several orders of the signature sort the texts; texts that share a long prefix
in one of them are candidates.  How long depends on the region: where many
texts share a prefix, more of the signature is used, until a region is small
enough to compare its members.  Candidates are confirmed on their full
shingle sets.  Texts that stay crowded at the longest prefix are compared with
their whole crowd on the full sets.  Links are closed to groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.frames import map_texts, read_table
from tradeflow.operators.joins import small_side
from tradeflow.session import stage

SHINGLE = 5                    # words
SIMILARITY = 85                # percent, unless asked otherwise: 100 * intersection >= 85 * union
BINS = 192                     # signature length
TREES = 24                     # sorted orders
REGION = 96                    # texts of a region; those of larger ones form crowds
PART_TEXTS = 4_000             # texts and shingles of a crowd that a task holds, twice
PART_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.RandomState(5)
_ORDERS = [_random.permutation(BINS) for _ in range(TREES)]
_PROBES = _random.randint(0, BINS, (8 * BINS, BINS))


def prefix_depths(similarity: int) -> list[int]:
    """How many signature values the texts of a region share, at first and at most.

    At the longest prefix, one pair in 10,000 of just this similarity (percent) shares none in any tree.
    """
    longest = int(math.log(1 - 1e-4 ** (1 / TREES)) / math.log(min(similarity, 99) / 100))
    return sorted({max(1, longest - 2), max(1, longest)})


def loose_share(similarity: int) -> float:
    """Share of equal signature values from which a pair is confirmed: the similarity less six deviations."""
    s = similarity / 100
    return s - 6 * math.sqrt(s * (1 - s) / BINS)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text with fewer words
    has one shingle, a text without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = max(1, len(codes) - SHINGLE + 1)
    out = np.full(n, len(codes) if len(codes) < SHINGLE else SHINGLE, np.uint64)
    for i in range(min(SHINGLE, len(codes))):
        out = (out ^ codes[i:i + n]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted set: the least hash of each of BINS equal ranges.

    An empty range takes the value of a range drawn at random, the same one for all texts.
    """
    edges = np.searchsorted(hashes, _EDGES)
    filled = np.diff(np.append(edges, len(hashes))) > 0
    values = hashes[np.minimum(edges, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    for probe in _PROBES:
        if not len(empty):
            break
        source = probe[empty]
        hit = filled[source]
        values[empty[hit]] = values[source[hit]]
        empty = empty[~hit]
    values[empty] = hashes[0]
    return ((values * _MIX) >> np.uint64(48)).astype(np.uint16)


_EDGES = (np.arange(BINS, dtype=np.float64) * (2.0 ** 64 / BINS)).astype(np.uint64)


def _measure():
    def of(texts: list) -> list:
        sizes, keys, signatures = [], [], []
        for t in texts:
            h = shingles(t)
            sizes.append(len(h))
            keys.append(hashlib.md5(h.tobytes()).digest() if len(h) else None)
            signatures.append(signature(h).tobytes() if len(h) else None)
        return [sizes, keys, signatures]
    return of


def _sets():
    def of(texts: list) -> list:
        sets = [shingles(t) for t in texts]
        return [[hashlib.md5(s.tobytes()).digest() for s in sets], [s.view(np.int64) for s in sets]]
    return of


def _prefixes(batches: Iterator[pa.RecordBatch], depths: list[int]) -> Iterator[pa.RecordBatch]:
    """For every text and tree: the hashes of its signature prefixes, shortest first."""
    for batch in batches:
        n = batch.num_rows
        s = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, BINS).astype(np.uint64)
        for tree, order in enumerate(_ORDERS):
            h, levels = np.full(n, tree + 1, np.uint64), []
            for depth, column in enumerate(order[:depths[-1]], 1):
                h = (h ^ s[:, column]) * _MIX
                h ^= h >> np.uint64(31)
                if depth in depths:
                    levels.append(pa.array(h.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *levels], names=["id", *[f"p{d}" for d in depths]])


def _compare(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Pairs of texts of one region, but not of one crowd, whose signatures agree in ``share``; rows come sorted by region."""
    rest = None
    def pairs(region, crowd, ids, s):
        for step in range(1, len(ids)):
            same = region[step:] == region[:-step]
            if not same.any():
                return
            same = np.flatnonzero(same & (crowd[step:] != crowd[:-step]))
            for part in np.array_split(same, len(same) // 20_000 + 1):
                close = part[(s[part] == s[part + step]).mean(axis=1) >= share]
                a, b = ids[close], ids[close + step]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
    for batch in batches:
        now = (*[batch.column(c).to_numpy() for c in ("region", "crowd", "id")],
               np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, BINS))
        if rest:
            now = tuple(np.concatenate(x) for x in zip(rest, now))
        cut = int(np.argmax(now[0] == now[0][-1])) if len(now[0]) else 0    # the last region may go on
        yield from pairs(*[x[:cut] for x in now])
        rest = tuple(x[cut:] for x in now)
    if rest:
        yield from pairs(*rest)


def find_regions(texts: DataFrame, similarity: int) -> tuple[DataFrame, DataFrame]:
    """Where ``texts`` (id, signature) may have similar ones: regions (id, region) and crowds (id, crowd).

    A crowd joins the texts of all regions that are too large at the longest prefix and have texts in common.
    """
    depths = prefix_depths(similarity)
    levels = [f"p{d}" for d in depths]
    rows = texts.mapInArrow(lambda batches: _prefixes(batches, depths), ", ".join(["id long", *[f"{p} long" for p in levels]]))
    regions = None
    for depth, p in enumerate(levels):
        shared = rows.join(rows.groupBy(p).agg(F.count("*").alias("n")).where("n > 1"), p)
        if depth == 0:
            shared = stage(shared, "regions")       # few texts share a prefix with another one
        found = shared.where(F.col("n") <= REGION).select("id", F.xxhash64(F.lit(depth), p).alias("region"))
        regions = found if regions is None else regions.union(found)
        rows = shared.where(F.col("n") > REGION).drop("n")
    heads = rows.groupBy(p).agg(F.min("id").alias("head"))
    return regions, connected_components(rows.join(heads, p).select(F.col("id").alias("a"), F.col("head").alias("b"))).toDF("id", "crowd")


def candidate_pairs(texts: DataFrame, regions: DataFrame, crowds: DataFrame, similarity: int) -> DataFrame:
    """Distinct pairs a < b of ``texts`` (id, signature) that may be similar and are not in one crowd."""
    placed = texts.join(small_side(crowds, 2_000_000), "id", "left").withColumn("crowd", F.coalesce("crowd", "id"))
    members = regions.join(placed, "id").repartition("region").sortWithinPartitions("region")
    return members.mapInArrow(lambda batches: _compare(batches, loose_share(similarity)), "a long, b long").distinct()


def _link_block(block: pa.Table, similarity: int) -> pa.Table:
    """Links that connect all similar texts (id, shingles) of a block, each text reached once.

    A text is compared with those that none before it has reached, so a group of copies costs little
    more than reading it.
    """
    ids, shingle_lists = block.column("id").to_numpy(), block.column("shingles").combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy()
    codes = np.unique(shingle_lists.flatten().to_numpy(), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = lambda i: codes[ends[i] - sizes[i]:ends[i]]
    rest, owner = codes, np.repeat(np.arange(len(ids)), sizes)
    held, unseen, links = np.zeros(len(codes), bool), np.ones(len(ids), bool), []
    for first in range(len(ids)):
        todo = [first] if unseen[first] else []
        unseen[first] = False
        while todo:
            i = todo.pop()
            held[own(i)] = True
            common = np.bincount(owner[held[rest]], minlength=len(ids))
            held[own(i)] = False
            new = np.flatnonzero(unseen & (100 * common >= similarity * (sizes[i] + sizes - common)))
            if len(new):
                unseen[new] = False
                todo.extend(new)
                links.append((np.full(len(new), ids[i]), ids[new]))
                left = unseen[owner]
                rest, owner = rest[left], owner[left]
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (ids[:0], ids[:0])
    return pa.table({"a": a, "b": b})


def crowd_links(crowds: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of each crowd, found on their full ``sets`` (id, shingles).

    A crowd is dealt into parts, and any two parts meet in one block, so no pair is left out.
    """
    members = crowds.join(sets, "id")
    parts = F.greatest(F.least(F.lit(8), F.ceil(F.count("*") / 256)), F.ceil(F.count("*") / PART_TEXTS),
                       F.ceil(F.sum(F.size("shingles")) / PART_SHINGLES)).cast("long")
    dealt = (members.join(small_side(members.groupBy("crowd").agg(parts.alias("parts"))), "crowd")
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts = 1 or part != other"))
    return (dealt.select("crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "shingles")
            .groupBy("crowd", "low", "high").applyInArrow(lambda block: _link_block(block, similarity), "a long, b long"))


def similar_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    component_id is the smallest id linked with the document, directly or through others; kept marks
    that document.  Texts without words have no links.  Rows with a null id are never linked and are
    kept; rows that repeat an id count as one document with several texts.
    """
    measured = stage(map_texts(docs, ["doc_id"], "n_shingles long, set_key binary, signature binary", _measure)
                     .select("doc.doc_id", "n_shingles", "set_key", "signature"), "signatures")
    # Texts with the same set are one text from here on, known by a number and named by the smallest id.
    known = measured.where("doc_id is not null and set_key is not null")
    texts = stage(known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
                  .withColumn("id", F.monotonically_increasing_id()), "texts")
    signatures = texts.select("id", "signature")
    regions, crowds = find_regions(signatures, similarity)
    pairs = stage(candidate_pairs(signatures, regions, crowds, similarity), "candidates")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowds.select("id")).distinct()
    names = stage(texts.drop("signature").join(small_side(asked, 2_000_000), "id"), "names")
    sets = stage(map_texts(docs.join(small_side(names.select("doc_id").distinct(), 2_000_000), "doc_id", "left_semi"), ["doc_id"],
                           "set_key binary, shingles array<long>", _sets)
                 .select("doc.doc_id", "set_key", "shingles").join(small_side(names, 2_000_000), ["doc_id", "set_key"])
                 .select("id", "shingles"), "shingle-sets")
    links = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
             .withColumn("common", F.size(F.array_intersect("x", "y")))
             .where(100 * F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))
    links = links.union(crowd_links(crowds, sets, similarity))
    named = lambda end, new: small_side(names.select(F.col("id").alias(end), F.col("doc_id").alias(new)), 2_000_000)
    links = links.join(named("a", "x"), "a").join(named("b", "y"), "b").select("x", "y").toDF("a", "b")
    # An id with several texts links them.
    again = known.join(texts.select("set_key", F.col("doc_id").alias("id")), "set_key").where("doc_id != id").select("doc_id", "id").distinct()
    components = connected_components(links.union(again))
    return (measured.join(components, measured.doc_id == components.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def remove_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of ``docs``, the one with the smallest id; repeated rows of an id go too."""
    dropped = similar_groups(docs.select("doc_id", "text"), similarity).where("not kept").select("doc_id").distinct()
    left = docs.join(small_side(dropped, 2_000_000), "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id is null").union(left.where("doc_id is not null").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
