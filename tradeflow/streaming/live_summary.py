"""A monthly trade summary that stays current while deliveries arrive.

Two small tables are kept below one folder, both partitioned by month:

* ``days``    the share of every delivery in each document date: lines, CIF and quantity by section and
              origin country.  Of each date only the last delivery's share stays, and of each file name only
              the last delivery's undated lines;
* ``months``  the summary itself, the sums of these shares.

A batch of deliveries is aggregated once.  Its shares replace those of the same dates, and only the months
they touch are written again, so an update costs the same however much was loaded before.  Which share stays
depends on the deliveries' times and names alone: their order of arrival does not matter, and a delivery that
is processed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.decode import with_chapter
from tradeflow.operators.normalize import declarations
from tradeflow.plans.loads import path_exists
from tradeflow.session import stage

NO_MONTH = "-"          # partition of the lines without a readable date
MEASURES = ["lines", "cif", "qty"]
DAYS_SCHEMA = ("DD string, src_file string, src_mtime timestamp, section string, PA_ORIG string, "
               "lines long, cif double, qty double, month string")
MONTHS_SCHEMA = "section string, PA_ORIG string, lines long, cif double, qty double, month string"


def month_of(fecha) -> F.Column:
    return F.coalesce(F.date_format(fecha, "yyyy-MM"), F.lit(NO_MONTH))


def trade_summary(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """Lines, CIF and quantity per month, tariff section and origin country, null being a group of its own."""
    return with_chapter(decl, hs, "left").groupBy(F.date_format("fecha", "yyyy-MM").alias("mes"), "section", "PA_ORIG").agg(
        F.count("*").alias("lines"), F.sum("CIF_ITEM").alias("cif"), F.sum("CANT_MERC").alias("qty"))


def delivery_shares(lines: DataFrame, hs: DataFrame) -> DataFrame:
    """The ``days`` rows of raw lines, and one without lines per delivery: it retires the undated lines of earlier ones."""
    shares = with_chapter(declarations(lines), hs, "left").groupBy(
        "DD", "src_file", "src_mtime", "section", "PA_ORIG", month_of(F.col("fecha")).alias("month")).agg(
        F.count("*").alias("lines"), F.sum("CIF_ITEM").alias("cif"), F.sum("CANT_MERC").alias("qty"))
    return stage(shares, "summary-shares")


def current_shares(shares: DataFrame) -> DataFrame:
    """The shares that count: of each date those of its last delivery, undated ones of each file name's last delivery."""
    none = F.lit(None)
    marks = shares.select("src_file", "src_mtime").distinct().select(
        none.cast("string").alias("DD"), "src_file", "src_mtime", none.cast("string").alias("section"), none.cast("string").alias("PA_ORIG"),
        F.lit(0).cast("long").alias("lines"), none.cast("double").alias("cif"), none.cast("double").alias("qty"), F.lit(NO_MONTH).alias("month"))
    # A delivery that came twice has the same shares twice; a mark adds nothing to a share of the same group.
    keys = ["DD", "src_file", "src_mtime", "section", "PA_ORIG", "month"]
    once = shares.unionByName(marks).groupBy(*keys).agg(*[F.max(m).alias(m) for m in MEASURES])
    rivals = Window.partitionBy("DD", F.when(F.col("DD").isNull(), F.col("src_file")))
    delivery = F.struct("src_mtime", "src_file")
    return once.withColumn("_last", F.max(delivery).over(rivals)).where(delivery == F.col("_last")).drop("_last")


def _replace_months(rows: DataFrame, path: str) -> None:
    rows.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def update_summary(lines: DataFrame, hs: DataFrame, path: str) -> None:
    """Bring the summary below ``path`` up to date with the raw lines of one or more whole deliveries."""
    spark = lines.sparkSession
    shares = delivery_shares(lines, hs)
    if path_exists(spark, f"{path}/days"):
        months = shares.select("month").union(spark.range(1).select(F.lit(NO_MONTH))).distinct()
        before = spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days")
        shares = shares.unionByName(before.join(F.broadcast(months), "month", "left_semi"))     # one row per month
    # Written aside first: the partitions it replaces are read for it.
    current = stage(current_shares(shares), "summary-days")
    _replace_months(current, f"{path}/days")
    _replace_months(current.groupBy("month", "section", "PA_ORIG").agg(*[F.sum(m).alias(m) for m in MEASURES]), f"{path}/months")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary as it is now: mes, section, PA_ORIG, lines, cif, qty."""
    return spark.read.schema(MONTHS_SCHEMA).parquet(f"{path}/months").where("lines > 0").select(
        F.nullif("month", F.lit(NO_MONTH)).alias("mes"), "section", "PA_ORIG", "lines", "cif", "qty")
