"""Quality profile: hand-made frame and the raw declaration lines."""

from compare import duck
from tradeflow.operators.quality import profile
from tradeflow.plans import jobs


def test_profile_hand_made(spark):
    rows = [("a", "01012024"), ("a", "01012024"), ("a", "01012024"), (None, None), ("b", "31022024"), ("c", "NA")]
    df = spark.createDataFrame(rows, "x string, DD string")
    out = {r["column_name"]: r for r in profile(df, ["x", "DD", "FORM"]).collect()}
    assert set(out) == {"x", "DD", "FORM"}
    assert out["FORM"]["present"] is False and out["FORM"]["nulls"] is None and out["FORM"]["spark_type"] is None
    assert out["x"]["nulls"] == 1 and out["DD"]["nulls"] == 1 and out["x"]["spark_type"] == "string"
    r = out["x"]
    assert (r["total_rows"], r["duplicate_rows"], r["empty_rows"], r["dd_unreadable"]) == (6, 2, 1, 2)


def test_profile_of_import_lines(spark, sf001):
    got = jobs.table_quality_profile(spark, sf001)
    sql = """SELECT count(*) AS total_rows,
      count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM import_lines) d) AS duplicate_rows FROM import_lines"""
    want = duck(sf001, sql).iloc[0]
    rows = got.collect()
    assert len(rows) == 45 + 1  # the table's 45 columns plus the absent expected column FORM
    r = rows[0]
    assert r["total_rows"] == want["total_rows"] and r["duplicate_rows"] == want["duplicate_rows"]
    dd = duck(sf001, "SELECT count(*) AS n FROM import_lines x WHERE DD IS NOT NULL AND "
                     "TRY_STRPTIME(CASE WHEN regexp_full_match(lpad(DD, 8, '0'), '[0-9]{8}') THEN lpad(DD, 8, '0') END, "
                     "'%d%m%Y') IS NULL").iloc[0]["n"]
    assert r["dd_unreadable"] == dd
    nulls = duck(sf001, "SELECT count(*) - count(CIF_ITEM) AS n FROM import_lines").iloc[0]["n"]
    assert {x["column_name"]: x["nulls"] for x in rows}["CIF_ITEM"] == nulls


def test_profile_shows_the_columns_of_the_file(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/import_lines.parquet").limit(50)
    lines.drop("ADU").withColumn("NEW", lines.DD).union(lines.drop("ADU").withColumn("NEW", lines.DD)).write.parquet(f"{tmp_path}/import_lines.parquet")
    out = {r["column_name"]: r for r in jobs.table_quality_profile(spark, str(tmp_path)).collect()}
    assert out["ADU"]["present"] is False and out["NEW"]["present"] is True
    assert out["DD"]["total_rows"] == 100 and out["DD"]["duplicate_rows"] >= 50
