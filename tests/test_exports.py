"""Decoded CSV export and taxpayer extracts."""

import glob
import os

import pandas as pd
import pytest

from compare import assert_same, duck
from tradeflow.plans import exports, jobs
from tradeflow.session import shared_dir


def test_declaration_export_rows_and_csv(spark, sf001):
    rows = jobs.declaration_export(spark, sf001)
    assert rows.columns == exports.EXPORT_COLUMNS
    assert_same(rows, duck(sf001, exports.DECLARATION_EXPORT_SQL))
    files = sorted(glob.glob(f"{shared_dir(spark)}/tradeflow/declaration_export/*/csv/part-*.csv"), key=lambda p: p)
    assert files
    newest = max(files, key=lambda p: __import__("os").path.getmtime(p))
    csv = pd.read_csv(newest, dtype=str, keep_default_na=False)
    assert list(csv.columns) == exports.EXPORT_COLUMNS and len(csv) == rows.count() <= 50_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_export_writes_every_line(spark, data_root_dir, folder):
    folder = str(data_root_dir / folder)
    rows = jobs.declaration_export_wide(spark, folder)
    assert_same(rows, duck(folder, exports.DECLARATION_EXPORT_WIDE_SQL))
    written = max(glob.glob(f"{shared_dir(spark)}/tradeflow/declaration_export_wide/*/csv"), key=os.path.getmtime)
    csv = spark.read.option("header", True).option("multiLine", True).option("escape", '\\').csv(written)
    assert csv.columns == rows.columns and csv.count() == rows.count()


def test_export_limit_is_applied(spark):
    from pyspark.sql import functions as F
    decl = spark.range(120).select(F.col("id").cast("string").alias("NUMENCRIPTADO"), F.lit(None).cast("date").alias("fecha"),
                                   *[F.lit(None).cast("string").alias(c) for c in
                                     ["ARANC_NAC", "DNOMBRE", "DMARCA", "DD", "NUM_UNICO_IMPORTADOR", "PA_ORIG", "PA_ADQ",
                                      "CODCOMUN", "VIA_TRAN"]],
                                   F.lit(1.0).alias("CIF_ITEM"), F.lit(2.0).alias("CANT_MERC"))
    d = spark.createDataFrame([("PAIS", "1", "X")], "dict_name string, code string, gloss string")
    reg = spark.createDataFrame([], "rut string, razon_social string, fecha_inicio_vig date")
    import tempfile
    out = exports.declaration_export(decl, d, reg, tempfile.mkdtemp() + "/csv", limit=50)
    assert out.count() == 50
    assert [r["DD"] for r in out.collect()] == [None] * 50


def test_taxpayer_extracts(spark, odd):
    got = jobs.taxpayer_extract_export(spark, odd)
    assert_same(got, duck(odd, exports.TAXPAYER_EXTRACT_EXPORT_SQL))
