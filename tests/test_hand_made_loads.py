"""Load semantics on hand-built deliveries; salted top-k; union of yearly sets."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.topk import top_k_per_group
from tradeflow.plans import loads, summary
from tradeflow.schema import RAW_LINES_SCHEMA


def raw(spark, rows):
    """rows: (file, mtime seconds, NUMENCRIPTADO, DD) -> raw lines with every other field null."""
    out = []
    for f, m, n, dd in rows:
        rec = {c.name: None for c in RAW_LINES_SCHEMA.fields}
        rec.update(src_file=f, src_mtime=dt.datetime.fromtimestamp(m, dt.timezone.utc).replace(tzinfo=None),
                   NUMENCRIPTADO=n, DD=dd, CIF_ITEM="1,5")
        out.append(tuple(rec[c.name] for c in RAW_LINES_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_LINES_SCHEMA)


def state(spark, table, ledger):
    return sorted((r["src_file"], r["NUMENCRIPTADO"], r["DD"])
                  for r in loads.read_table(spark, table, ledger).collect())


def test_incremental_rules(spark):
    work = tempfile.mkdtemp(prefix="tradeflow-hand-")
    table, ledger = f"{work}/t", f"{work}/l"
    first = raw(spark, [("ENE 2024.txt", 100, "a1", "01012024"), ("ENE 2024.txt", 100, "a2", "02012024"),
                        ("ENE 2024.txt", 100, "a3", None), ("FEB 2024.txt", 200, "b1", "02012024")])
    assert loads.incremental_load(first, table, ledger).count() == 2
    # 02012024 is held by both files: the later delivery (FEB, mtime 200) wins the whole date.
    assert state(spark, table, ledger) == [("ENE 2024.txt", "a1", "01012024"), ("ENE 2024.txt", "a3", None),
                                           ("FEB 2024.txt", "b1", "02012024")]
    # ENE rewritten (newer mtime) without undated lines and with a new line for 01012024.
    second = raw(spark, [("ENE 2024.txt", 300, "a9", "01012024"), ("FEB 2024.txt", 200, "b1", "02012024")])
    pend = loads.incremental_load(second, table, ledger).collect()
    assert [(r["archivo"], r["reason"]) for r in pend] == [("ENE 2024.txt", "changed")]
    assert state(spark, table, ledger) == [("ENE 2024.txt", "a9", "01012024"), ("FEB 2024.txt", "b1", "02012024")]
    # Same files again: nothing pending, nothing changes.
    assert loads.incremental_load(second, table, ledger).count() == 0
    assert state(spark, table, ledger) == [("ENE 2024.txt", "a9", "01012024"), ("FEB 2024.txt", "b1", "02012024")]


def test_stream_merge_is_order_independent(spark):
    from tradeflow.streaming.file_load import apply_deliveries
    a = raw(spark, [("A.txt", 100, "a", "01012024"), ("A.txt", 100, "au", None)])
    b = raw(spark, [("B.txt", 200, "b", "01012024")])
    a2 = raw(spark, [("A.txt", 300, "a2", "05012024")])
    states = []
    for order in ([a, b, a2], [a2, b, a], [b, a2, a, b]):
        work = tempfile.mkdtemp(prefix="tradeflow-merge-")
        for batch in order:
            apply_deliveries(batch, f"{work}/t", f"{work}/l")
        states.append(state(spark, f"{work}/t", f"{work}/l"))
    # B owns 01012024; A's undated line is retired by A's later delivery; A2 owns 05012024.
    assert states[0] == [("A.txt", "a2", "05012024"), ("B.txt", "b", "01012024")]
    assert states[0] == states[1] == states[2]


def test_salted_top_k_matches_brute_force(spark):
    rows = [("hot", f"x{i:05d}", float(i % 97)) for i in range(5000)] + [("cold", "y1", 1.0), ("cold", "y2", 1.0)]
    df = spark.createDataFrame(rows, "g string, item string, score double")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 3, salt_by=["item"], buckets=16)
    got = {(r["g"], r["rank"]): r["item"] for r in got.collect()}
    for g in ("hot", "cold"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [got[(g, i + 1)] for i in range(len(want))] == [r[1] for r in want]


def test_union_of_yearly_sets_by_name(spark):
    y1 = spark.createDataFrame([(1, "a")], "ano int, x string")
    y2 = spark.createDataFrame([("b", 2, 9.5)], "x string, ano int, extra double")
    u = summary.union_years([y1, y2]).orderBy("ano").collect()
    assert [(r["ano"], r["x"], r["extra"]) for r in u] == [(1, "a", None), (2, "b", 9.5)]


def test_duplicate_chapter_fails(spark):
    from tradeflow.sources.dims import hs_categories
    hs = spark.createDataFrame([("7", "CH 07", "Veg"), ("07", "dup", "Veg"), ("10", "CH 10", "Veg")],
                               "chapter string, hs_description string, section string")
    with pytest.raises(ValueError):
        hs_categories(hs)
    ok = hs_categories(spark.createDataFrame([("7", "CH 07", "Veg")], "chapter string, hs_description string, section string"))
    assert ok.first()["chapter"] == "07"


def test_lines_that_survive_are_found_in_one_read(spark, tmp_path):
    """Made-up lines: delivery B replaces A's date, each file keeps its last undated lines."""
    when = "timestamp'2024-01-01 00:00:0%d'"
    rows = [("A", 1, "'05012024'"), ("A", 1, "'06012024'"), ("A", 1, "NULL"), ("B", 2, "'05012024'"), ("A", 3, "NULL"), ("A", 3, "NULL"), ("C", 4, "'07012024'")]
    spark.sql("SELECT * FROM VALUES " + ", ".join(f"('{f}', {when % t}, {d})" for f, t, d in rows) + " AS t(src_file, src_mtime, DD)").write.parquet(
        f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    winners = spark.sql(f"SELECT * FROM VALUES ('05012024', {when % 2}, 'B'), ('06012024', {when % 1}, 'A') AS t(DD, src_mtime, src_file)").selectExpr(
        "DD", "struct(src_mtime, src_file) AS winner")
    files = spark.sql(f"SELECT 'A' AS src_file, {when % 3} AS last")
    kept = loads.lines_of(lines, winners, files)
    assert sorted((r.src_file, r.src_mtime.second, r.DD or "") for r in kept.collect()) == [
        ("A", 1, "06012024"), ("A", 3, ""), ("A", 3, ""), ("B", 2, "05012024")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count(" parquet") == 1
