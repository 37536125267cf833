"""Numbering the rows of a DataFrame in a total order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import stage

BLOCK_BITS = 33          # monotonically_increasing_id holds the partition above these bits, the row below them


def numbered(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """``rows`` with their place (0, 1, ...) in ``order``, as a new long column ``name``.

    A range-partitioned sort gives every partition a stretch of the order, and the sizes of the
    partitions (one row each) say where each stretch begins.  Equal rows get places of their own in
    any order.  ``rows`` is read twice, once to find the ranges: pass a stored table.
    """
    row = f"_{name}"
    placed = stage(rows.orderBy(*order).withColumn(row, F.monotonically_increasing_id()), "ordered")
    block = F.shiftright(row, BLOCK_BITS)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy(block.alias("_block")).count()
             .select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    return (placed.join(F.broadcast(first), block == F.col("_block"))
            .withColumn(name, F.col("_first") + F.col(row).bitwiseAND((1 << BLOCK_BITS) - 1))
            .drop(row, "_block", "_first"))
