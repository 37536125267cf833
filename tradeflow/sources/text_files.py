"""Monthly declaration text files: headerless, ``;``-separated, latin-1, fields named by position.

Names in the files are never used: the first ``len(names)`` fields of every
line take the given names, missing trailing fields are null and extra fields
are ignored.  Every field is read as text under a fixed schema (never
inferred); empty fields and the usual missing-value tokens become null.  The
file name and modification time come from the file source's ``_metadata``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions import file_year, null_if_token
from tradeflow.schema import LINE_COLUMNS

CSV_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1", "header": "false", "quote": '"', "escape": '"',
               "mode": "PERMISSIVE"}


def _schema(names: list[str], extra: list[str] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in list(names) + list(extra)])


def _with_source(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(F.url_decode(F.col("_metadata.file_name")).alias("src_file"),
                     F.col("_metadata.file_modification_time").alias("src_mtime"),
                     *[null_if_token(F.col(n)).alias(n) for n in names])


def read_text_lines(spark: SparkSession, path: str, names: list[str] | None = None, glob: str | None = None,
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw lines of the text files under ``path``: src_file, src_mtime and the named text fields."""
    names = list(names or LINE_COLUMNS)
    reader = spark.read.schema(_schema(names)).options(**{**CSV_OPTIONS, "encoding": encoding})
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _with_source(reader.option("recursiveFileLookup", "true").csv(path), names)


def tolerant_scan(spark: SparkSession, path: str, names: list[str] | None = None, glob: str | None = None,
                  encoding: str = "ISO-8859-1") -> DataFrame:
    """Like ``read_text_lines`` but lines with more fields than ``names`` are dropped; short lines are padded.

    One extra field ``_more`` is read with a null marker that never occurs, so
    a present-but-empty extra field reads as empty text while an absent one is
    null: a line is too long exactly when ``_more`` is not null.
    """
    names = list(names or LINE_COLUMNS)
    reader = spark.read.schema(_schema(names, ["_more"])).options(
        **{**CSV_OPTIONS, "encoding": encoding, "nullValue": "\u0000"})
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", "true").csv(path)
    return _with_source(df.where(F.col("_more").isNull()), names)


def convert_text_files(spark: SparkSession, path: str, out: str, names: list[str] | None = None,
                       year: int | None = None, glob: str | None = None) -> DataFrame:
    """Convert raw text files to Parquet, one folder per year (``file_year=YYYY``), all columns text.

    The year is the first run of four digits in the file name, or ``year``
    when given.  Returns the converted rows read back.
    """
    names = list(names or LINE_COLUMNS)
    lines = read_text_lines(spark, path, names, glob)
    y = F.lit(year).cast("int") if year is not None else file_year(F.col("src_file"))
    lines.withColumn("file_year", y).write.mode("overwrite").partitionBy("file_year").parquet(out)
    schema = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_mtime", T.TimestampType())]
                          + [T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField("file_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)


def read_parquet_positional(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Monthly Parquet files whose own column names are unreliable: the first ``len(names)`` columns
    (or fewer, if the files have fewer) take the given names by position, missing ones are null, all text.

    File name and time come from ``_metadata`` as for the text files.
    """
    names = list(names or LINE_COLUMNS)
    df = spark.read.parquet(path)
    n = min(len(df.columns), len(names))
    cols = [F.col(f"`{df.columns[i]}`").cast("string").alias(names[i]) for i in range(n)]
    cols += [F.lit(None).cast("string").alias(c) for c in names[n:]]
    positioned = df.select(*cols, F.col("_metadata.file_name").alias("_fn"),
                           F.col("_metadata.file_modification_time").alias("_fm"))
    return positioned.select(F.url_decode("_fn").alias("src_file"), F.col("_fm").alias("src_mtime"),
                             *[null_if_token(F.col(c)).alias(c) for c in names])
