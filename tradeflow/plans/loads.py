"""Loading the declarations table: full rebuild, pending-file check and incremental date replacement.

Table layout (Parquet, Hive-style partitions)::

    <table>/ano=<year>/DD=<ddMMyyyy>/src_part=-/part-*.parquet        dated lines
    <table>/ano=__HIVE_DEFAULT_PARTITION__/DD=__HIVE_DEFAULT_PARTITION__/src_part=<file>/...   undated lines

A date is the unit of replacement: a newer delivery holding a date replaces
every line of that date, so the date's partition is overwritten with Spark's
dynamic partition overwrite (only the touched partitions change, also when
the job reruns).  Undated lines cannot be keyed by date, so they live under
their file name and are replaced per file.

The ledger is an append-only Parquet log, one row per loaded delivery
(``archivo, mtime, filas, procesado, amount_rejects, load_kind``); its current
state is the latest row per file name.  A delivery loaded incrementally (or
by the stream) also retires the undated lines of earlier deliveries of the
same file name: ``read_table`` hides them through a broadcast join with the
ledger, so no partition ever has to be deleted by hand.  Data is written before the ledger, so a job
that stops in between simply reloads the same deliveries on rerun with the
same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions import normalise_dd, null_if_token
from tradeflow.operators.joins import small_side
from tradeflow.operators.normalize import declarations, rejected_amounts
from tradeflow.plans.sql import L_CTE
from tradeflow.schema import DECLARATIONS_SCHEMA, declaration_columns
from tradeflow.session import materialize, stage

PARTITIONS = ["ano", "DD", "src_part"]
UNDATED = "-"

LEDGER_SCHEMA = T.StructType([
    T.StructField("archivo", T.StringType()), T.StructField("mtime", T.DoubleType()),
    T.StructField("filas", T.IntegerType()), T.StructField("procesado", T.TimestampType()),
    T.StructField("amount_rejects", T.LongType()), T.StructField("load_kind", T.StringType())])

# Ledger rows of these kinds replace the undated lines of earlier deliveries of the same file name.
REPLACING_KINDS = ["incremental", "stream"]

TABLE_SCHEMA = T.StructType(DECLARATIONS_SCHEMA.fields + [T.StructField("src_part", T.StringType())])

# Which delivery last wrote each date: a small append-only log next to the ledger, so a load can
# decide whether an arriving delivery is newer without listing the (large) table.
OWNER_SCHEMA = T.StructType([T.StructField("DD", T.StringType()), T.StructField("src_mtime", T.TimestampType()),
                             T.StructField("src_file", T.StringType())])


def owners_path(ledger: str) -> str:
    return ledger.rstrip("/") + "_date_owners"


def date_winners(figures: DataFrame) -> DataFrame:
    """The last delivery, in (time, file name) order, of every date: DD and winner (src_mtime, src_file)."""
    return figures.where(F.col("DD").isNotNull()).groupBy("DD").agg(F.max(F.struct("src_mtime", "src_file")).alias("winner"))


def append_owners(winners: DataFrame, ledger: str, mode: str = "append") -> None:
    """Record the owner delivery of every date of ``winners``."""
    winners.select("DD", "winner.src_mtime", "winner.src_file").coalesce(1).write.mode(mode).parquet(owners_path(ledger))


def read_owners(spark: SparkSession, ledger: str) -> DataFrame:
    """Current owner (latest delivery) of every date written so far: DD and owner (src_mtime, src_file)."""
    path = owners_path(ledger)
    log = spark.read.schema(OWNER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], OWNER_SCHEMA)
    return log.groupBy("DD").agg(F.max(F.struct("src_mtime", "src_file")).alias("owner"))


def epoch_seconds(ts) -> F.Column:
    return (F.unix_micros(ts) / F.lit(1_000_000.0)).cast("double")


def file_listing(lines: DataFrame) -> DataFrame:
    """Deliveries present in the raw lines: (archivo, mtime in epoch seconds, lines)."""
    return lines.groupBy("src_file", "src_mtime").agg(F.count("*").alias("lines")).select(
        F.col("src_file").alias("archivo"), epoch_seconds(F.col("src_mtime")).alias("mtime"), "lines")


def text_file_listing(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Deliveries of a folder of text files from file metadata only (contents are not read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(folder).select("path", "modificationTime")
    return files.select(F.url_decode(F.regexp_extract("path", "([^/]+)$", 1)).alias("archivo"),
                        epoch_seconds(F.col("modificationTime")).alias("mtime"), F.lit(None).cast("long").alias("lines"))


def read_ledger(spark: SparkSession, path: str | None) -> DataFrame:
    """Current ledger: the latest row per file name of the append-only ledger log."""
    if not path or not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    log = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    latest = F.max(F.struct("procesado", "mtime", "filas", "amount_rejects", "load_kind"))
    return log.groupBy("archivo").agg(latest.alias("_l")).select(
        "archivo", "_l.mtime", "_l.filas", "_l.procesado", "_l.amount_rejects", "_l.load_kind")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_ledger(rows: DataFrame, path: str, kind: str | None = None) -> None:
    if kind is not None or "load_kind" not in rows.columns:
        rows = rows.withColumn("load_kind", F.lit(kind).cast("string"))
    rows.select(*[f.name for f in LEDGER_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(path)


def load_figures(lines: DataFrame) -> DataFrame:
    """Lines and rejected amounts of every delivery and date: src_file, src_mtime, DD, lines, amount_rejects.

    One read of the raw lines tells everything a load has to know about them: which delivery holds which date,
    and what the ledger records.  The result, a few rows per delivery, is stored.
    """
    dated = lines.select("src_file", "src_mtime", normalise_dd(null_if_token(F.col("DD"))).alias("DD"), rejected_amounts(lines).alias("_bad"))
    return stage(dated.groupBy("src_file", "src_mtime", "DD").agg(
        F.count("*").alias("lines"), F.sum("_bad").cast("long").alias("amount_rejects")), "load-figures")


def ledger_rows(figures: DataFrame) -> DataFrame:
    """One ledger row per delivery: file name, time, line count, load time, reject count."""
    return figures.groupBy("src_file", "src_mtime").agg(F.sum("lines").alias("filas"), F.sum("amount_rejects").alias("amount_rejects")).select(
        F.col("src_file").alias("archivo"), epoch_seconds(F.col("src_mtime")).alias("mtime"),
        F.col("filas").cast("int").alias("filas"), F.current_timestamp().alias("procesado"), "amount_rejects")


def amount_rejects_by_file(lines: DataFrame) -> DataFrame:
    """Per delivery: lines and amount cells holding text that is not a number (they load as null).

    Lets a load be checked before it runs; the full build records the same
    count in its ledger.  Columns: archivo, mtime, lines, amount_rejects.
    """
    return lines.withColumn("_bad", rejected_amounts(lines)).groupBy("src_file", "src_mtime").agg(
        F.count("*").alias("lines"), F.sum("_bad").cast("long").alias("amount_rejects")).select(
        F.col("src_file").alias("archivo"), epoch_seconds(F.col("src_mtime")).alias("mtime"), "lines", "amount_rejects")


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries that are new (no ledger row of that name) or newer than the ledger's time.

    Ledger rows of files no longer listed are ignored.  Columns: archivo, mtime, lines, reason.
    """
    led = ledger.select(F.col("archivo").alias("_a"), F.col("mtime").alias("_m"))
    j = listing.join(small_side(led), F.col("archivo") == F.col("_a"), "left")
    return j.where(F.col("_a").isNull() | (F.col("_m") < F.col("mtime"))).select(
        "archivo", "mtime", "lines",
        F.when(F.col("_a").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("reason"))


def deliveries_of(lines: DataFrame, deliveries: DataFrame, keep: bool = True) -> DataFrame:
    """Lines belonging (``keep``) or not belonging to the listed deliveries (archivo, mtime)."""
    keys = small_side(deliveries.select(F.col("archivo").alias("_pf"), F.col("mtime").alias("_pm")))
    cond = (F.col("src_file") == F.col("_pf")) & (epoch_seconds(F.col("src_mtime")) == F.col("_pm"))
    return lines.join(keys, cond, "left_semi" if keep else "left_anti")


def _with_layout(decl: DataFrame) -> DataFrame:
    return decl.withColumn("src_part", F.when(F.col("DD").isNull(), F.col("src_file")).otherwise(F.lit(UNDATED)))


def write_table(decl: DataFrame, table: str, dynamic: bool = False, partitions: int | None = None) -> None:
    """Write lines to their (ano, DD, file) partitions.

    The ``rebalance`` hint lets AQE size the write tasks from the data: small
    dates are packed into one task, and a hot date (a third of all lines, say)
    is split over several tasks by the advisory partition size, so output
    files stay few and evenly sized whatever the skew.  ``partitions`` forces
    a fixed hash partitioning instead.
    """
    rows = _with_layout(decl)
    if partitions:
        rows = rows.repartition(partitions, *[F.col(c) for c in PARTITIONS])
    else:
        rows = rows.hint("rebalance", *PARTITIONS)
    writer = rows.write.mode("overwrite").partitionBy(*PARTITIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table)


def read_table(spark: SparkSession, table: str, ledger: str | None = None, more: Sequence[str] = ()) -> DataFrame:
    """The declarations table, columns in their usual order (partition values typed by the schema).

    ``more`` names text columns that the table holds besides the usual ones (see ``full_build``).

    With ``ledger``, undated lines of deliveries superseded by a later
    incremental or streamed delivery of the same file name are left out.
    """
    schema = T.StructType(TABLE_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in more])
    rows = spark.read.schema(schema).parquet(table)
    if ledger and path_exists(spark, ledger):
        retired = small_side(spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                             .where(F.col("load_kind").isin(REPLACING_KINDS))
                             .groupBy("archivo").agg(F.max("mtime").alias("_rm")))
        rows = rows.join(retired, F.col("src_file") == F.col("archivo"), "left").where(
            F.col("DD").isNotNull() | F.col("_rm").isNull() | (epoch_seconds(F.col("src_mtime")) >= F.col("_rm")))
    return rows.select(*declaration_columns(), *more)


def _with_year(lines: DataFrame, year: int | None, more: Sequence[str] = ()) -> DataFrame:
    decl = declarations(lines, more)
    return decl.withColumn("file_year", F.lit(year).cast("int")) if year is not None else decl


def full_build(lines: DataFrame, table: str, ledger: str, year: int | None = None,
               partitions: int | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Rebuild the table from every raw line (repeats kept) and write one ledger row per delivery.

    ``year`` overrides the year taken from the file names; ``more`` names columns of ``lines`` to keep besides
    the usual ones.  Returns the per delivery ledger rows written (with the count of unparseable amounts).
    """
    spark = lines.sparkSession
    figures = load_figures(lines)
    write_table(_with_year(lines, year, more), table, dynamic=False, partitions=partitions)
    append_owners(date_winners(figures), ledger, mode="overwrite")
    rows = ledger_rows(figures).withColumn("load_kind", F.lit("build"))
    rows.write.mode("overwrite").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def lines_of(decl: DataFrame, winners: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that survive a load: dated ones of their date's winner, undated ones of their file's last delivery.

    ``winners``: DD, winner (src_mtime, src_file).  ``files``: src_file, last (its src_mtime).  Both are small;
    dates and files that they lack are left out.
    """
    # One pass over the lines: reading and parsing them costs more than both joins.
    rows = decl.join(small_side(winners.select("DD", "winner")), "DD", "left").join(small_side(files.select("src_file", "last")), "src_file", "left")
    last = F.when(F.col("DD").isNull(), F.col("src_mtime") == F.col("last")).otherwise(F.struct("src_mtime", "src_file") == F.col("winner"))
    return rows.where(last).select(*decl.columns)


def last_deliveries(figures: DataFrame) -> DataFrame:
    """The last delivery of every file name: src_file, last (src_mtime)."""
    return figures.groupBy("src_file").agg(F.max("src_mtime").alias("last"))


def incremental_load(lines: DataFrame, table: str, ledger: str, years: list[int] | None = None,
                     check_only: bool = False, listing: DataFrame | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Load only new or rewritten deliveries, replacing the dates they hold, then upsert the ledger.

    years:      only deliveries whose file year is one of these.
    check_only: return the pending deliveries without loading anything.
    listing:    deliveries available (default: derived from ``lines``).
    Returns the pending deliveries (archivo, mtime, lines, reason).
    """
    spark = lines.sparkSession
    listing = listing if listing is not None else file_listing(lines)
    if years:
        listing = listing.where(
            F.nullif(F.regexp_extract("archivo", "([0-9]{4})", 1), F.lit("")).try_cast("int").isin(list(years)))
    pending = pending_files(listing, read_ledger(spark, ledger))
    if check_only:
        return pending
    pending = materialize(pending)
    new_lines = deliveries_of(lines, pending)
    figures = load_figures(new_lines)
    winners = date_winners(figures)
    write_table(lines_of(declarations(new_lines), winners, last_deliveries(figures)), table, dynamic=True, partitions=partitions)
    append_owners(winners, ledger)
    append_ledger(ledger_rows(figures), ledger, "incremental")
    return pending


# ---- reference SQL (DuckDB, views named like the tables) ------------------------------------
FULL_BUILD_SQL = L_CTE + "SELECT * FROM L"

PENDING_FILES_SQL = """
WITH LS AS (SELECT src_file AS archivo, epoch_us(src_mtime) / 1e6 AS mtime, count(*) AS lines
            FROM import_lines GROUP BY src_file, src_mtime)
SELECT LS.archivo, LS.mtime, LS.lines, CASE WHEN l.archivo IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM LS LEFT JOIN load_ledger l ON l.archivo = LS.archivo WHERE l.archivo IS NULL OR l.mtime < LS.mtime"""

INCREMENTAL_LOAD_SQL = L_CTE + """,
P AS (SELECT DISTINCT src_file, src_mtime FROM import_lines x LEFT JOIN load_ledger l ON l.archivo = x.src_file
      WHERE l.archivo IS NULL OR l.mtime < epoch_us(x.src_mtime) / 1e6),
PL AS (SELECT L.* FROM L SEMI JOIN P ON P.src_file = L.src_file AND P.src_mtime = L.src_mtime),
BL AS (SELECT L.* FROM L ANTI JOIN P ON P.src_file = L.src_file AND P.src_mtime = L.src_mtime),
WD AS (SELECT DD, max({'m': src_mtime, 'f': src_file}) AS w FROM PL WHERE DD IS NOT NULL GROUP BY DD),
WU AS (SELECT src_file, max(src_mtime) AS m FROM P GROUP BY src_file)
SELECT PL.* FROM PL JOIN WD ON WD.DD = PL.DD AND WD.w = {'m': PL.src_mtime, 'f': PL.src_file}
UNION ALL SELECT BL.* FROM BL WHERE BL.DD IS NOT NULL AND BL.DD NOT IN (SELECT DD FROM WD)
UNION ALL SELECT PL.* FROM PL JOIN WU ON WU.src_file = PL.src_file AND WU.m = PL.src_mtime WHERE PL.DD IS NULL
UNION ALL SELECT BL.* FROM BL WHERE BL.DD IS NULL AND BL.src_file NOT IN (SELECT src_file FROM P)"""


_AMOUNTS = ["CIF_ITEM", "CANT_MERC", "FOB", "FLETE", "SEGURO", "CIF", "PRE_UNIT", "ADVAL_ALA"]
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA')"
AMOUNT_REJECTS_BY_FILE_SQL = "SELECT src_file AS archivo, epoch_us(src_mtime) / 1e6 AS mtime, count(*) AS lines, " + " + ".join(
    f"count_if({c} IS NOT NULL AND {c} NOT IN {_TOKENS} AND NOT regexp_full_match(replace({c}, ',', '.'), "
    f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))" for c in _AMOUNTS) + " AS amount_rejects FROM import_lines GROUP BY src_file, src_mtime"


# ---- entry points over a folder of monthly text files ----------------------------------------

def build_from_folder(spark: SparkSession, folder: str, table: str, ledger: str, year: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Full rebuild from every text file under ``folder`` (``year`` overrides the file names' year)."""
    from tradeflow.sources.text_files import read_text_lines
    return full_build(read_text_lines(spark, folder, glob=glob), table, ledger, year=year)


def load_from_folder(spark: SparkSession, folder: str, table: str, ledger: str, years: list[int] | None = None,
                     check_only: bool = False, glob: str = "*.txt") -> DataFrame:
    """Incremental load of the new or rewritten text files under ``folder``; ``check_only`` only lists them.

    Pending files are found from file metadata alone; only their contents are read.
    """
    from tradeflow.sources.text_files import read_text_lines
    listing = text_file_listing(spark, folder, glob)
    return incremental_load(read_text_lines(spark, folder, glob=glob), table, ledger, years=years,
                            check_only=check_only, listing=listing)
