"""Summary reports against their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from compare import assert_same, duck
from tradeflow.plans import jobs, summary

CASES = [
    (jobs.monthly_totals, summary.MONTHLY_TOTALS_SQL),
    (jobs.kpis, summary.KPIS_SQL),
    (jobs.monthly_by_origin, summary.MONTHLY_BY_ORIGIN_SQL),
    (jobs.monthly_by_acquisition, summary.MONTHLY_BY_ACQUISITION_SQL),
    (jobs.year_over_year, summary.YEAR_OVER_YEAR_SQL),
    (jobs.country_month_matrix, summary.COUNTRY_MONTH_MATRIX_SQL),
    (jobs.country_month_matrix_acquisition, summary.COUNTRY_MONTH_MATRIX_ACQUISITION_SQL),
    (jobs.breakdown_all, summary.BREAKDOWN_ALL_SQL),
    (jobs.grouped_sum, summary.GROUPED_SUM_SQL),
    (jobs.cost_breakdown, summary.COST_BREAKDOWN_SQL),
    (jobs.by_section, summary.BY_SECTION_SQL),
    (jobs.product_hierarchy, summary.PRODUCT_HIERARCHY_SQL),
    (jobs.product_hierarchy_rollup, summary.PRODUCT_HIERARCHY_ROLLUP_SQL),
    (jobs.effective_tariff, summary.EFFECTIVE_TARIFF_SQL),
    (jobs.avg_price_origin, summary.AVG_PRICE_ORIGIN_SQL),
    (jobs.avg_price_acquisition, summary.AVG_PRICE_ACQUISITION_SQL),
    (jobs.share_by_origin, summary.SHARE_BY_ORIGIN_SQL),
    (jobs.filter_metadata, summary.FILTER_METADATA_SQL),
    (jobs.section_options, summary.SECTION_OPTIONS_SQL),
    (jobs.hs_options_for_section, summary.HS_OPTIONS_FOR_SECTION_SQL),
    (jobs.years_available, summary.YEARS_AVAILABLE_SQL),
    (jobs.multi_year_union, summary.MULTI_YEAR_UNION_SQL),
    (jobs.distinct_values, summary.DISTINCT_VALUES_SQL),
] + [(getattr(jobs, name), summary.breakdown_sql(col, metric, top)) for name, col, metric, top in summary.BREAKDOWNS]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root_dir, job, sql, which):
    folder = str(data_root_dir / which)
    assert_same(job(spark, folder), duck(folder, sql))


ADDED = [(getattr(jobs, f"share_by_{n}"), summary.share_sql(c)) for n, c in
         [("acquisition", "PA_ADQ"), ("cargo_type", "TPO_CARGA"), ("transport", "VIA_TRAN"),
          ("package", "TPO_BUL1"), ("second_package", "TPO_BUL2")]]


@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_share_by_other_columns(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))
