"""Delivered text lines and their packages: hand-made lines, and all given ones against Python's csv reader."""

import csv

import pytest

from tradeflow.plans import jobs, packages
from tradeflow.schema import LAYOUT, NULL_TOKENS
from tradeflow.sources.delivered_lines import split_lines
from tradeflow.sources.tables import TableFolder


def line(**fields):
    return ";".join(fields.get(c, "") for c in LAYOUT)


def test_lines_by_hand(spark):
    full = line(NUMENCRIPTADO="1", TPO_BUL1=" 80 ", CANT_BUL1="3", TPO_BUL8="99", ID_BULTOS="80", DNOMBRE='"a;""b"""', DMARCA="c", MON_699="9")
    rows = [(1, full), (2, full), (3, "2;102;;NA"), (4, ""), (5, "  "), (6, line(NUMENCRIPTADO="3", CANT_BUL2="1 ", DNOMBRE="a;b", CIF_ITEM="5")),
            (7, line(CANT_BUL3="-1", CANT_BUL4="1" * 18, CANT_BUL5="1" * 19, CANT_BUL6="0", TPO_BUL7="null")), (8, '1;"open;2'),
            (9, line(TPO_BUL1='5" x', TPO_BUL2='6" y', DMARCA='"a;""b;"";"', MON_699="7;8;9"))]
    made = split_lines(spark.createDataFrame(rows, "line_id long, line string"))
    got = {r.line_id: r for r in made.collect()}
    assert sorted(got) == [1, 2, 3, 6, 7, 8, 9]
    assert (got[1].DNOMBRE, got[1].DMARCA, got[1].MON_699, got[1].CIF_ITEM, got[1].too_long) == ('a;"b"', "c", "9", None, False)
    assert (got[3].TPO_DOCTO, got[3].ADU, got[3].FORM, got[3].MON_699) == ("102", None, None, None)
    assert (got[6].NUMENCRIPTADO, got[6].CANT_BUL2, got[6].DNOMBRE, got[6].CIF_ITEM, got[6].too_long) == ("3", "1 ", None, None, True)
    assert (got[9].TPO_BUL1, got[9].TPO_BUL2, got[9].DMARCA, got[9].too_long) == ('5" x', '6" y', None, True)
    dictionary = spark.createDataFrame([("BULTO", "80", "CAJA"), ("PAIS", "99", "X")], "dict_name string, code string, gloss string")
    assert sorted(map(tuple, packages.package_manifest(made, dictionary).collect()), key=str) == [
        (1, 1, "80", "CAJA", 3, "CAJA"), (1, 8, "99", None, None, "CAJA"), (2, 1, "80", "CAJA", 3, "CAJA"), (2, 8, "99", None, None, "CAJA"),
        (6, 2, None, None, 1, None), (7, 3, None, None, None, None), (7, 4, None, None, int("1" * 18), None), (7, 5, None, None, None, None),
        (7, 6, None, None, 0, None), (9, 1, '5" x', None, None, None), (9, 2, '6" y', None, None, None)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_given_line(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    t = TableFolder(spark, folder)
    gloss = {r.code: r.gloss for r in t.dictionary.where("dict_name = 'BULTO'").collect()}
    expected = []
    for r in t.read("delivery_text").collect():
        cells = next(csv.reader([r.line], delimiter=";"), [])
        f = {c: None if v in NULL_TOKENS else v for c, v in zip(LAYOUT, cells)}
        for i in range(1, 9):
            code, n = f.get(f"TPO_BUL{i}"), f.get(f"CANT_BUL{i}")
            if code or n:
                code = code and code.strip(" ")
                expected.append((r.line_id, i, code, gloss.get(code), int(n) if n and n.strip(" ").isdigit() else None,
                                 gloss.get((f.get("ID_BULTOS") or "").strip(" "))))
    assert len(expected) > 1_000
    assert sorted(map(tuple, jobs.package_manifest(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_full_layout_load_keeps_every_field(spark, data_root_dir):
    folder = str(data_root_dir / "sf0.001")
    lines = split_lines(TableFolder(spark, folder).read("delivery_text")).collect()
    table = {r.line_id: r for r in jobs.full_layout_load(spark, folder).collect()}
    assert len(table) == len(lines)
    for r in lines:
        assert all(table[str(r.line_id)][c] == r[c] for c in ("TPO_BUL8", "CANT_BUL3", "ID_BULTOS", "DESOBS4", "MON_178", "PA_ORIG"))
