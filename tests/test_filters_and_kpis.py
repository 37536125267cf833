"""Hand-built frames: headline figures and every search input, including odd rows."""

import datetime as dt

import pytest
from tradeflow.operators.joins import small_side
from tradeflow.plans import summary

COLS = ("NUMENCRIPTADO string, ARANC_NAC string, NUM_UNICO_IMPORTADOR string, fecha date, ano int, "
        "DNOMBRE string, DMARCA string, DVARIEDAD string, DOTRO1 string, DOTRO2 string, ATR_5 string, ATR_6 string, "
        "PA_ORIG string, PA_ADQ string, CODCOMUN string, VIA_TRAN string, CIF_ITEM double")


@pytest.fixture(scope="module")
def lines(spark):
    d = dt.date
    rows = [
        ("1", "62101000", "76543210-K", d(2024, 3, 5), 2024, "Manzana roja", None, None, None, None, None, None, "336", "336", "13101", "1", 10.0),
        ("2", "30049000", "94470000", d(2024, 12, 31), 2024, "Jarabe", "MARCA%", None, None, None, None, None, "225", "220", "05101", "4", 20.0),
        ("3", "01012100", " 9447 ", d(2023, 1, 1), 2023, None, None, "manzana verde", None, None, None, None, "999", "999", "5101", "4", 30.0),
        ("4", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
        ("5", "6210", "12.345.678-9", d(2025, 6, 1), 2025, "ÑANDÚ", None, None, None, None, None, "x_y", "1", "101", "13101", "7", 40.0),
    ]
    return spark.createDataFrame(rows, COLS)


@pytest.fixture(scope="module")
def dictionary(spark):
    # Made-up glosses for the test.
    rows = [("PAIS", "336", "CHINA"), ("PAIS", "225", "ESTADOS UNIDOS"), ("PAIS", "220", "CANADÁ"),
            ("PAIS", "101", "ESPAÑA"), ("COMUNA", "13101", "SANTIAGO"), ("COMUNA", "05101", "VALPARAÍSO"),
            ("TRANSPORTE", "4", "AÉREO"), ("TRANSPORTE", "1", "MARÍTIMO")]
    return spark.createDataFrame(rows, "dict_name string, code string, gloss string")


def kept(df):
    return sorted(r["NUMENCRIPTADO"] for r in df.select("NUMENCRIPTADO").collect())


def test_broadcast_check_sees_a_table_that_grew(spark, tmp_path):
    path = str(tmp_path / "grows")
    plan = lambda: small_side(spark.read.parquet(path), 10)._jdf.queryExecution().analyzed().toString()
    spark.range(5).write.parquet(path)
    assert "ResolvedHint" in plan()
    spark.range(20).write.mode("append").parquet(path)
    assert "ResolvedHint" not in plan()


def test_kpis_goldens(spark):
    m = spark.createDataFrame([("2024-01", 1000.0, 100.0), ("2024-02", 2000.0, 200.0)], "mes string, cif double, qty double")
    r = summary.kpis(m).first()
    assert (r["total_cif"], r["total_qty"], r["cif_per_qty"]) == (3000.0, 300.0, 10.0)
    z = summary.kpis(spark.createDataFrame([("2024-01", 1000.0, 0.0)], "mes string, cif double, qty double")).first()
    assert (z["total_cif"], z["total_qty"], z["cif_per_qty"]) == (1000.0, 0.0, 0.0)
    e = summary.kpis(spark.createDataFrame([], "mes string, cif double, qty double")).first()
    assert (e["total_cif"], e["total_qty"], e["cif_per_qty"]) == (0.0, 0.0, 0.0)


def test_monthly_totals_drop_months_without_finite_ratio(spark):
    rows = [(dt.date(2024, 1, 5), 10.0, 2.0), (dt.date(2024, 1, 9), None, 3.0), (dt.date(2024, 2, 1), 5.0, 0.0),
            (dt.date(2024, 3, 1), None, None), (None, 7.0, 1.0)]
    df = spark.createDataFrame(rows, "fecha date, CIF_ITEM double, CANT_MERC double")
    got = {r["mes"]: (r["cif"], r["qty"], r["cif_per_qty"]) for r in summary.monthly_totals(df).collect()}
    assert got == {"2024-01": (10.0, 5.0, 2.0)}


def test_normalisation_of_raw_cells(spark):
    from tradeflow.operators.normalize import declarations
    from tradeflow.schema import RAW_LINES_SCHEMA
    ts = dt.datetime(2024, 2, 1)
    base = {c.name: None for c in RAW_LINES_SCHEMA.fields}
    cases = [("5012024", "1234,5", "05012024", 1234.5), ("00000000", "1.234,56", None, None), ("abc", "NA", None, None),
             ("31022024", "-0,5", "31022024", -0.5), ("123456789", "", "12345678", None)]
    rows = []
    for dd, cif, _, _ in cases:
        r = dict(base, src_file="ENE 2024 - Importaciones 001.txt", src_mtime=ts, NUMENCRIPTADO="n", DD=dd, CIF_ITEM=cif)
        rows.append(tuple(r[c.name] for c in RAW_LINES_SCHEMA.fields))
    out = declarations(spark.createDataFrame(rows, RAW_LINES_SCHEMA)).select("DD", "CIF_ITEM", "fecha", "ano", "file_year").collect()
    for (dd, cif, want_dd, want_cif), r in zip(cases, out):
        assert r["DD"] == want_dd and r["CIF_ITEM"] == want_cif and r["file_year"] == 2024
    assert out[0]["fecha"] == dt.date(2024, 1, 5)
    assert out[3]["fecha"] is None and out[3]["ano"] == 2024  # impossible day keeps its year
