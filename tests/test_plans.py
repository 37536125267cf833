"""Plan shapes that keep the reports scalable (checked with explain, not timings)."""

import contextlib
import io

import pytest

from tradeflow.plans import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_share_total_needs_no_global_window(spark, sf001):
    p = plan_of(jobs.share_by_origin(spark, sf001))
    assert "Window" not in p  # the grand total is a scalar subquery, not SUM(...) OVER ()
    assert "Subquery" in p or "subquery" in p


def test_all_breakdowns_scan_the_lines_once(spark, sf001):
    p = plan_of(jobs.breakdown_all(spark, sf001))
    assert p.count("import_lines.parquet") == 1
    assert "partial_sum" in p  # map-side combine before the shuffle


def test_full_quantiles_never_buffer_a_group(spark, sf001):
    from tradeflow.operators.quantiles import exact_quantiles
    from tradeflow.sources.tables import TableFolder
    t = TableFolder(spark, sf001)
    p = plan_of(exact_quantiles(t.declarations, "CIF_ITEM", [0.5], keys=["PA_ORIG"]))
    assert "percentile_approx" in p
    assert "percentile(" not in p.replace("percentile_approx(", "")


def test_dimensions_broadcast_registry_not_hinted(spark, sf001):
    p = plan_of(jobs.importer_names(spark, sf001))
    assert "importer_registry.parquet" in p
    assert "BroadcastExchange" not in p.split("importer_registry.parquet")[0].rsplit("Exchange", 1)[-1]
    q = plan_of(jobs.by_transport(spark, sf001))
    assert "BroadcastHashJoin" in q


def test_columns_are_pruned_at_the_scan(spark, sf001):
    p = plan_of(jobs.monthly_totals(spark, sf001))
    schema = [line for line in p.splitlines() if "ReadSchema" in line or "import_lines.parquet" in line]
    joined = " ".join(schema)
    assert "DD" in joined and "CIF_ITEM" in joined and "DNOMBRE" not in joined


def test_keep_small_round_trips_and_enforces_its_bound(spark):
    from tradeflow.session import keep_small
    df = spark.createDataFrame([(i, f"id{i}" if i % 3 else None) for i in range(12)], "n long, id string")
    kept = keep_small(df, 12)
    assert kept.schema == df.schema
    assert sorted(kept.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        keep_small(df, 11)
    empty = keep_small(df.where("n < 0"), 5)
    assert empty.schema == df.schema and empty.count() == 0


def test_box_summary_takes_its_label_list_once(spark, sf001):
    df = jobs.price_box_origin_full(spark, sf001)
    assert "TakeOrderedAndProject" not in plan_of(df)  # the top labels were computed before the passes
    assert df.count() > 0


def test_quantile_ranking_sees_counted_values_only(spark, sf001):
    from tradeflow.operators.quantiles import exact_quantiles
    from tradeflow.sources.tables import TableFolder
    t = TableFolder(spark, sf001)
    p = plan_of(exact_quantiles(t.declarations, "CIF_ITEM", [0.5], keys=["PA_ORIG"]))
    # Every window sits above an aggregation (slice counts, value counts), never on the raw rows.
    for part in p.split("Window [")[1:]:
        below = part.split("Window [")[0]
        assert "HashAggregate" in below.split("Scan parquet")[0]


def test_name_lookup_of_an_empty_top_list(spark, sf001):
    from pyspark.sql import functions as F

    from tradeflow.plans import importers
    from tradeflow.sources.tables import TableFolder
    t = TableFolder(spark, sf001)
    none = t.declarations.where(F.lit(False))
    assert importers.share_by_importer(none, t.registry_raw).count() == 0
    assert importers.importer_concentration(none, t.registry_raw).count() == 0
