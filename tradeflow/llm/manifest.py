"""Merkle manifest of a dataset: one root for all documents, and a proof for each of them.

Documents are leaves.  The leaves of each source form a tree in which up to ``FANOUT`` neighbours share
a parent; the roots of the sources form one more tree on top.  A proof lists the siblings met on the way
from a leaf to the root, so a single document can be checked without the others.

Proofs come from pointer jumping: a node first knows its parent and the siblings it meets there.  Joining
the table with itself doubles the distance to the known ancestor and puts the lists of siblings together,
until every node knows the root.  Leaves take the proof of their parent, so the table that is
joined has a sixteenth of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import read_table
from tradeflow.llm.ordering import numbered
from tradeflow.operators.joins import small_side
from tradeflow.session import stage

FANOUT = 16
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
TOP = ""                 # the tree over the sources; keys of sources are never empty
NODE = ["tree", "level", "pos"]
SIBLINGS = "array<struct<left: string, right: string>>"


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value with its length in bytes in front, so that no two rows read the same."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def source_key(source: Column) -> Column:
    """Sorts as the sources do, null first, and is never null or empty."""
    return F.coalesce(F.concat(F.lit("1"), source.cast("string")), F.lit("0"))


def joined_hashes(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def sides(hashes: Column, i: Column) -> Column:
    """The hashes before and after number ``i`` (from 0), each put together as one text."""
    return F.struct(joined_hashes(F.slice(hashes, F.lit(1), i)).alias("left"),
                    joined_hashes(F.slice(hashes, i + 2, F.lit(FANOUT))).alias("right"))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes`` (tree, level, pos, size of the level, hash), with the children's hashes."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("pos", "hash"))), lambda c: c["hash"])
    return (nodes.groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("pos") / FANOUT).alias("pos"),
                          F.ceil(F.col("size") / FANOUT).alias("size")).agg(children.alias("children"))
            .withColumn("hash", F.sha2(joined_hashes(F.col("children")), 256)))


def climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of all nodes of some trees to their parents, and the roots of the trees.

    A link has the node (tree, level, pos), its parent's level and place (up_level, up_pos) and the siblings
    it meets there.  Every level is a stored table a sixteenth as large as the one below.
    """
    links, roots = [], [nodes.where("size = 1")]
    while not nodes.where("size > 1").isEmpty():
        above = stage(parents(nodes.where("size > 1")), "manifest-level")
        links.append(above.select("tree", "level", "pos", F.posexplode("children").alias("i", "_"), "children").select(
            "tree", (F.col("level") - 1).alias("level"), (F.col("pos") * FANOUT + F.col("i")).alias("pos"),
            F.col("level").alias("up_level"), F.col("pos").alias("up_pos"), F.array(sides(F.col("children"), F.col("i"))).alias("siblings")))
        nodes = above.drop("children")
        roots.append(nodes.where("size = 1"))
    none = nodes.select(*NODE, F.col("level").alias("up_level"), F.col("pos").alias("up_pos"),
                        F.array().cast(SIBLINGS).alias("siblings")).limit(0)
    return reduce(DataFrame.union, links, none), reduce(DataFrame.union, roots)


def jump(links: DataFrame) -> DataFrame:
    """tree, level, pos and the siblings up to the root for every node of ``links``.

    ``links`` names each node's parent as (up_tree, up_level, up_pos).  A node whose known ancestor
    has no link has reached the root.
    """
    up = ["up_tree", "up_level", "up_pos"]
    links = stage(links, "manifest-links")
    while True:
        # Only nodes that are someone's known ancestor are looked up: a sixteenth at first, soon a few.
        wanted = links.select(*[F.col(u).alias(n) for u, n in zip(up, NODE)]).distinct()
        far = stage(links.join(wanted, NODE, "left_semi").select(
            F.struct(*NODE).alias("known"), F.struct(*up).alias("next"), F.col("siblings").alias("more")), "manifest-ancestors")
        if far.isEmpty():
            return links.select(*NODE, "siblings")
        known = F.struct(*[F.col(u).alias(n) for u, n in zip(up, NODE)])
        links = stage(links.join(small_side(far, 10_000), known == F.col("known"), "left").select(
            *NODE, *[F.coalesce(F.col("next")[u], F.col(u)).alias(u) for u in up],
            F.when(F.col("more").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "more")).alias("siblings")), "manifest-links")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def prove(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The manifest of ``docs``: one row per row, with leaf, subroot (of its source), root and siblings.

    ``docs`` has doc_id, source and leaf (a hash).  Leaves stand in the order of their source and doc_id,
    null first; rows with the same doc_id, in the order of their leaves.  ``siblings`` lists the levels
    from the leaf's own to the root's, each with the hashes before (left) and after (right) the node; a
    level without other nodes has two empty texts.  ``keep`` names further columns to hand on.  An empty
    table gives no rows.
    """
    doc = F.struct("doc_id", "source", "leaf", *[F.col(c) for c in keep or []]).alias("doc")
    leaves = stage(docs.select(source_key(F.col("source")).alias("tree"), doc), "manifest-leaves")
    leaves = numbered(leaves, [F.asc("tree"), F.asc("doc.doc_id"), F.asc("doc.leaf")])
    sources = small_side(stage(leaves.groupBy(F.col("tree").alias("_tree")).agg(F.min("place").alias("_first"), F.count("*").alias("size")),
                               "manifest-sources"))
    pos = F.col("place") - F.col("_first")
    runs = (leaves.join(sources, F.col("tree") == F.col("_tree"))
            .groupBy("tree", F.floor(pos / FANOUT).alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size"), (F.col("size") == 1).alias("alone"))
            .agg(F.transform(F.sort_array(F.collect_list(F.struct(pos.alias("at"), F.struct("doc").alias("row")))), lambda r: r["row"]["doc"]).alias("docs")))
    hashes = F.transform("docs", lambda d: d["leaf"])
    # A source's only document is its root; all others meet their neighbours one level up.
    runs = stage(runs.select("tree", F.when(F.col("alone"), 0).otherwise(1).alias("level"), "pos", "size", "docs",
                             F.when(F.col("alone"), hashes[0]).otherwise(F.sha2(joined_hashes(hashes), 256)).alias("hash")), "manifest-runs")

    links, subroots = climb(runs.drop("docs"))
    subroots = stage(subroots, "manifest-subroots")
    ranked = stage(numbered(subroots.select("tree", "level", "hash"), [F.asc("tree")]), "manifest-subroots")
    count = ranked.count()
    top, root = climb(ranked.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("place").alias("pos"),
                                    F.lit(count).cast("long").alias("size"), "hash"))
    root = root.first()
    # In the tree over the sources, a leaf is the root of its source.
    names = small_side(ranked.select(F.lit(0).alias("level"), F.col("place").alias("pos"), F.col("tree").alias("s_tree"), F.col("level").alias("s_level")))
    top = top.join(names, ["level", "pos"], "left").select(
        F.coalesce("s_tree", "tree").alias("tree"), F.coalesce("s_level", "level").alias("level"),
        F.when(F.col("s_tree").isNull(), F.col("pos")).otherwise(0).alias("pos"),
        F.lit(TOP).alias("up_tree"), "up_level", "up_pos", "siblings")
    links = links.select(*NODE, F.col("tree").alias("up_tree"), "up_level", "up_pos", "siblings")
    paths = jump(links.unionByName(top))

    own = F.transform(hashes, lambda _, i: sides(hashes, i))
    rows = (runs.join(paths, NODE, "left")
            .join(small_side(subroots.select("tree", F.col("hash").alias("subroot"))), "tree")
            .select("level", "subroot", "siblings", F.explode(F.arrays_zip(F.col("docs").alias("doc"), own.alias("own"))).alias("r")))
    above = F.coalesce("siblings", F.array().cast(SIBLINGS))
    return rows.select("r.doc.*", "subroot", F.lit(root["hash"] if root else None).alias("root"),
                       F.when(F.col("level") == 0, above).otherwise(F.concat(F.array("r.own"), above)).alias("siblings"))


def check_tampering(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs`` and a trial of it: texts of some documents are altered, and their proofs must fail.

    Every document whose doc_id has a CRC-32 divisible by 5 is altered by writing its text in lower case (A-Z
    only), which changes nothing where the text has no capitals or is null.  ``folded_root`` is the root that
    the altered document leads to, ``verified`` tells whether it is the true one, and ``proof_sha256`` is the
    hash of all siblings.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = row_hash(*[F.translate(c, capitals, capitals.lower()) if c == "text" else F.col(c) for c in COLUMNS])
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    leaves = docs.select("doc_id", "source", row_hash(*map(F.col, COLUMNS)).alias("leaf"), F.when(chosen, altered).alias("altered"))
    proof = joined_hashes(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])))
    return (prove(leaves, ["altered"])
            .withColumn("proof_sha256", F.sha2(proof, 256))
            .withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("siblings")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a folder's documents, tried on altered texts."""
    return check_tampering(read_table(spark, folder, "documents").select(*COLUMNS))
