"""Codes whose dictionary entry has no gloss keep their code, so no report loses their lines."""

import datetime

import pytest

from tradeflow.plans import distributions, summary


@pytest.fixture(scope="module")
def lines(spark):
    day = datetime.date(2024, 1, 5)
    rows = [("1", day, 100.0, 10.0), (" 2", day, 50.0, 5.0), ("2", day.replace(month=2), 25.0, 5.0), ("3", day, 5.0, 1.0)]
    return spark.createDataFrame(rows, "PA_ORIG string, fecha date, CIF_ITEM double, CANT_MERC double")


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame([("PAIS", "1", "CHILE"), ("PAIS", "2", None)], "dict_name string, code string, gloss string")


def test_matrix_holds_all_value(lines, dictionary):
    got = {(r.label, r.mes): r.cif for r in summary.country_month_matrix(lines, dictionary).collect()}
    assert got == {("CHILE", "2024-01"): 100.0, ("CHILE", "2024-02"): 0.0, ("2", "2024-01"): 50.0, ("2", "2024-02"): 25.0,
                   ("3", "2024-01"): 5.0, ("3", "2024-02"): 0.0}


def test_box_keeps_the_label(spark, lines, dictionary):
    dear = spark.createDataFrame([("1", None, 900.0, 1.0)], lines.schema)      # cut off as the highest price
    got = {r.label: r.n for r in distributions.price_box_origin(lines.union(dear), dictionary).collect()}
    assert got == {"CHILE": 1, "2": 2, "3": 1}
