"""Data-quality profile of a raw table: columns present/missing, nulls, types, repeats, empty rows, bad dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import normalise_dd, null_if_token
from tradeflow.operators.joins import small_side
from tradeflow.session import stage


def profile(raw: DataFrame, expected: list[str], date_col: str = "DD") -> DataFrame:
    """One row per column of ``raw`` and per expected column, with table-wide figures on every row.

    Columns: column_name, present, spark_type, nulls, total_rows,
    duplicate_rows (rows minus distinct rows), empty_rows (every column null),
    dd_unreadable (non-null ``date_col`` whose normalised date does not exist).

    Null counts, totals, empty rows and unreadable dates come from one
    aggregation pass.  Repeated rows are looked for by a hash: only rows whose
    hash occurs again are compared in full.
    """
    cols = raw.columns
    types = dict(raw.dtypes)
    figures = [F.count("*").alias("total_rows"),
               F.count_if(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])).alias("empty_rows")]
    if date_col in cols:
        d = F.col(date_col)
        unreadable = d.isNotNull() & F.try_to_date(normalise_dd(null_if_token(d)), "ddMMyyyy").isNull()
        figures.append(F.count_if(unreadable).alias("dd_unreadable"))
    else:
        figures.append(F.lit(None).cast("long").alias("dd_unreadable"))
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = raw.agg(*figures, *nulls)
    hashed = raw.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
    again = stage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-hashes")
    groups = hashed.join(small_side(again), "_hash", "left_semi").groupBy("_hash", *[F.col(f"`{c}`") for c in cols]).agg((F.count("*") - 1).alias("more"))
    repeated = groups.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("d"))
    present = [F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                        F.lit(types[c]).alias("spark_type"), F.col(f"_n{i}").cast("long").alias("nulls"))
               for i, c in enumerate(cols)]
    absent = [F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                       F.lit(None).cast("string").alias("spark_type"), F.lit(None).cast("long").alias("nulls"))
              for c in expected if c not in cols]
    rows = one.select(F.explode(F.array(*present, *absent)).alias("p"), "total_rows", "empty_rows", "dd_unreadable")
    return rows.select("p.*", "total_rows", repeated.scalar().alias("duplicate_rows"),
                       "empty_rows", F.col("dd_unreadable").cast("long").alias("dd_unreadable"))
