"""Chapter suggestions, date replacements and the importers' declared activities."""

import datetime as dt

import pytest
from compare import assert_same, duck

from tradeflow.plans import activities, chapter_suggestions, corrections, jobs
from tradeflow.schema import DECLARATIONS_SCHEMA, PRODUCT_COLUMNS


def lines(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in DECLARATIONS_SCHEMA) for r in rows], DECLARATIONS_SCHEMA)


@pytest.fixture(scope="module")
def hs(spark):
    return spark.createDataFrame([("01", "", "Animals"), ("02", "", "Animals"), ("84", "", "Machines"), ("95", "", "Toys")],
                                 "chapter string, hs_description string, section string")


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_suggested_chapters_are_mostly_right(spark, data_root_dir, which):
    made = jobs.tariff_chapter_suggestion(spark, str(data_root_dir / which)).toPandas()
    assert made.suggested.notna().all() and len(made) > 100
    assert (made.groupby("producto").suggested.nunique() == 1).all()
    judged = made[made.differs.notna()]
    known = {"sf0.001": 0.14, "sf0.01": 0.9, "odd": 0.9}[which]         # few known lines: better than the most frequent chapter
    assert (~judged.differs.astype(bool)).mean() > known


def test_suggestions_by_hand(spark, hs):
    old, new = dt.date(2025, 1, 1), dt.date(2026, 2, 1)
    known = [("Pump small", "84")] * 2 + [("pump  TOY red", "95")] * 5 + [("Cow brown", "01")] * 3 + [("Meat brown", "02"), ("Pump big", "84"), ("Pump old", "84"),
                                                                                                  ("pump", "84"), ("pump", "84"), ("Soap", "34")]
    asked = {"PUMP toy": "95", "pump huge": "95", "Cow": "01", "grey brown": "01", "new": "95", "": "95", "soap": "95"}
    decl = lines(spark, *[{"DNOMBRE": p, "ARANC_NAC": c + "010000", "fecha": old} for p, c in known],
                 *[{"DNOMBRE": p, "ARANC_NAC": "84010000", "fecha": new} for p in asked], {"DNOMBRE": "Cow", "ARANC_NAC": None, "fecha": new})
    made = chapter_suggestions.chapter_suggestions(decl, hs, dt.date(2026, 1, 1)).collect()
    blanks = " " * (len(PRODUCT_COLUMNS) - 1)
    usual = "84"                                                        # six lines of 84, five of 95
    expected = {k: usual if v == "95" and k != "PUMP toy" else v for k, v in asked.items()}
    assert {r.producto.removesuffix(blanks): r.suggested for r in made} == expected
    assert sorted(((r.suggested, r.differs) for r in made if r.producto.startswith("Cow")), key=str) == [("01", None), ("01", True)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_date_replacements(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    assert_same(jobs.date_replacement_audit(spark, folder), duck(folder, corrections.DATE_REPLACEMENTS_SQL))


def test_date_replacements_by_hand(spark):
    def delivery(file, hour, *declarations):
        return [{"src_file": file, "src_mtime": dt.datetime(2024, 1, 1, hour), "DD": "05012024", "NUMENCRIPTADO": n, "CIF_ITEM": c} for n, c in declarations]
    rows = delivery("a", 1, ("1", 1.0), ("1", 2.0), ("2", 4.0), (None, None)) + delivery("b", 2, ("2", 5.0)) + delivery("a", 2, ("1", None))
    made = corrections.date_replacements(lines(spark, *rows, {"src_file": "c", "src_mtime": dt.datetime(2024, 1, 2), "NUMENCRIPTADO": "1"}))
    assert sorted(tuple(r)[1:2] + tuple(r)[3:4] + tuple(r)[5:] for r in made.collect()) == [("a", "a", 4, 1, 7.0, None, 1), ("b", "a", 1, 1, None, 5.0, 1)]


def test_activity_check_by_hand(spark, hs):
    def bought(firm, code, cif):
        return {"NUM_UNICO_IMPORTADOR": firm, "ARANC_NAC": code, "CIF_ITEM": cif}
    decl = lines(spark, bought("12.345.678-9", "0101", 5.0), bought("12345678", "0201", 5.0), bought(" 12345678-9 ", "8401", 10.0), bought("12345678", "9901", 99.0),
                 bought("12345678", "8401", None), bought("7", "8401", 1.0), bought("8", "8401", 1.0), bought("", "8401", 1.0), bought(None, "8401", 1.0))
    told = [("12345678 ", "farm"), ("12345678", "farm"), ("12345678", "ranch"), ("7", "toys"), ("8", "odd jobs"), ("9", "farm"), ("7", None)]
    mapping = spark.createDataFrame([("farm", "Animals", 1.0), ("ranch", "Animals", 0.5), ("toys", "Toys", 0.3), ("odd jobs", "Unspecified", 0.0)],
                                    "activity string, section string, score double")
    made = activities.importer_activity_check(decl, hs, spark.createDataFrame(told, "rut string, desc_actividad_economica string"), mapping)
    assert sorted(map(tuple, made.collect())) == [("12345678", 20.0, 10.0, "Animals", True), ("7", 1.0, 0.0, "Machines", False)]


def test_activity_check_adds_up(spark, odd):
    made = jobs.importer_activity_check(spark, odd).toPandas()
    assert len(made) > 50 and made.firm_id.is_unique and (made.cif_declared <= made.cif + 1e-6).all()
    assert made.main_declared.any() and not made.main_declared.all()
