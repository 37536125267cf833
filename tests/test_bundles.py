"""Tab bundles: every report of a tab from one shared filtered input equals the report run alone."""

import json

import pandas as pd
import pytest

from compare import assert_same
from tradeflow.plans import bundles, distributions, jobs, summary
from tradeflow.sources.tables import TableFolder


@pytest.mark.parametrize("tab", ["Resumen", "Transporte y Rutas"])
def test_bundle_reports_equal_single_reports(spark, sf001, tab):
    t = TableFolder(spark, sf001)
    b = bundles.tab_reports(tab, t.declarations, jobs._dims_of(t))
    for name, df in b.reports.items():
        single = getattr(jobs, name)(spark, sf001)
        assert_same(df, single.toPandas())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_filtered_countries_equal_reports_over_the_filtered_lines(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    t = TableFolder(spark, folder)
    kept = t.declarations.where("(ARANC_NAC like '84%' or ARANC_NAC like '85%') and fecha between '2020-01-01' and '2025-12-31'")
    singles = {"monthly_by_origin": summary.monthly_by_country(kept, t.dictionary, "PA_ORIG"),
               "country_month_matrix_acquisition": summary.country_month_matrix(kept, t.dictionary, "PA_ADQ"),
               "price_box_origin": distributions.price_box_origin(kept, t.dictionary, top_prices=10000)}
    made = jobs.filtered_country_tab(spark, folder).toPandas()
    assert set(made.report) == set(bundles.TABS["Paises"])
    for name, df in singles.items():
        expected = df.toPandas()
        keys = [c for c in ("mes", "code", "label") if c in expected]
        long = expected.melt(keys, var_name="measure")
        assert len(long) > 5
        part = made[made.report == name]
        assert part.drop(columns=keys + ["report", "measure", "value"]).isna().all(axis=None)
        assert_same(spark.createDataFrame(part[keys + ["measure", "value"]]), long)


def test_bundle_summary_job(spark, sf001):
    rows = jobs.report_tab_bundle(spark, sf001).collect()
    assert [r["report"] for r in rows] == bundles.TABS["Resumen"]
    assert all(r["rows"] >= 1 for r in rows)


def test_bundle_rows_round_trip_to_each_report(spark, sf001):
    rows = jobs.report_tab_bundle_rows(spark, sf001, tab="Financiero").collect()
    assert {r["tab"] for r in rows} == {"Financiero"}
    assert {r["report"] for r in rows} == set(bundles.TABS["Financiero"])
    for name in bundles.TABS["Financiero"]:
        single = getattr(jobs, name)(spark, sf001)
        parsed = pd.DataFrame([json.loads(r["row"]) for r in rows if r["report"] == name])
        assert list(parsed.columns) == single.columns
        assert_same(single, parsed)
