"""Variants and helpers: positional Parquet input, wide export, lookup by column, hierarchy rollup."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tradeflow.plans import exports, summary
from tradeflow.sources.tables import TableFolder
from tradeflow.sources.text_files import read_parquet_positional


def test_positional_parquet(spark):
    d = tempfile.mkdtemp(prefix="tradeflow-pos-")
    # Column names in the file are junk on purpose; positions carry the meaning.
    spark.createDataFrame([("1", "x", "NA")], "a string, b string, c string").write.parquet(f"{d}/ENE 2019.parquet")
    got = read_parquet_positional(spark, f"{d}/ENE 2019.parquet", ["N", "M", "O", "P"]).collect()[0]
    assert (got["N"], got["M"], got["O"], got["P"]) == ("1", "x", None, None)
    assert got["src_file"].startswith("part-")


def test_wide_export(spark, sf001):
    t = TableFolder(spark, sf001)
    rows = exports.declaration_export(t.declarations, t.dictionary, t.registry_raw,
                                      tempfile.mkdtemp() + "/csv", limit=100, wide=True)
    assert rows.columns == exports.EXPORT_COLUMNS + list(exports.WIDE_EXTRA)
    assert rows.count() == 100


def test_hierarchy_rollup_sums(spark, sf001):
    t = TableFolder(spark, sf001)
    r = summary.product_hierarchy_rollup(t.declarations, t.hs)
    leaves = r.where("level = 3").agg(F.sum("cif")).first()[0]
    tops = r.where("level = 1").agg(F.sum("cif")).first()[0]
    mids = r.where("level = 2").agg(F.sum("cif")).first()[0]
    assert leaves == pytest.approx(tops) and mids == pytest.approx(tops)
    by_sec = {x["section"]: x["cif"] for x in summary.by_section(t.declarations, t.hs).collect()}
    for x in r.where("level = 1").collect():
        assert x["cif"] == pytest.approx(by_sec[x["section"]])
