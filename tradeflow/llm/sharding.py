"""Consistent assignment of documents to shards with jump hashing.

A key walks through growing shard numbers.  At shard ``b`` a pseudo-random
number drawn from (key, b) says how far the next jump goes; the walk stops
before the jump that would leave the last shard.  Adding one shard therefore
either leaves a key where it is or moves it to the new shard, and no ring or
assignment table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.frames import read_table
from tradeflow.session import stage

# A key makes about ln(shards) jumps; more than this many do not happen for any real shard count.
MAX_JUMPS = 96


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key; null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(b: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) / F.lit(2.0 ** 53)   # in (0, 1]
        target = F.floor((b + 1) / draw)
        return F.when(target < shards, target).otherwise(b)

    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its shard, its place there and its measures.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('key': the id and the
    shard count alone decide), shard, slot (0, 1, ... without gaps within a shard) and grown_shard
    (the shard if one more is appended).  A null text counts as empty.  Rows with a null or a
    repeated id go to the same shard as each other but get slots of their own.

    Slots come from the counts of each (shard, input partition): a shard's rows are numbered in
    blocks, so no task ever holds a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("block")), "shards")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "block").count()
             .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(first, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("first_slot") + F.col("place")).cast("long").alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` as Parquet, one folder per shard (column ``jump_shard``)."""
    docs.withColumn("jump_shard", jump_shard(F.col("doc_id"), shards)).write.partitionBy("jump_shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all documents of a folder to eight shards."""
    return assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
