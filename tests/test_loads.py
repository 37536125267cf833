"""Full build, pending check and incremental load of the declarations table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from tradeflow.plans import jobs, loads
from tradeflow.plans.loads import AMOUNT_REJECTS_BY_FILE_SQL, FULL_BUILD_SQL, INCREMENTAL_LOAD_SQL, PENDING_FILES_SQL
from tradeflow.sources.tables import TableFolder

COLS = ["src_file", "src_mtime", "NUMENCRIPTADO", "DD", "ARANC_NAC", "CIF_ITEM", "fecha", "ano", "file_year"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_full_build_keeps_every_line(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    out = jobs.declarations_full_build(spark, folder).select(*COLS)
    assert_same(out, duck(folder, FULL_BUILD_SQL))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pending_files(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    assert_same(jobs.pending_files_check(spark, folder), duck(folder, PENDING_FILES_SQL))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_incremental_load_replaces_dates_and_is_idempotent(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    out = jobs.declarations_incremental_load(spark, folder)
    assert_same(out.select(*COLS), duck(folder, INCREMENTAL_LOAD_SQL))


def test_incremental_rerun_and_ledger(spark, data_root_dir):
    folder = str(data_root_dir / "sf0.001")
    t = TableFolder(spark, folder)
    work = tempfile.mkdtemp(prefix="tradeflow-inc-")
    table, ledger = f"{work}/table", f"{work}/ledger"
    first = loads.incremental_load(t.lines, table, ledger).count()
    n_files = t.lines.select("src_file", "src_mtime").distinct().count()
    assert first == n_files  # empty ledger: every delivery is new
    before = sorted(map(tuple, loads.read_table(spark, table, ledger).select(*COLS).collect()), key=str)
    assert loads.incremental_load(t.lines, table, ledger).count() == 0
    assert loads.incremental_load(t.lines, table, ledger, check_only=True).count() == 0
    after = sorted(map(tuple, loads.read_table(spark, table, ledger).select(*COLS).collect()), key=str)
    assert before == after
    led = loads.read_ledger(spark, ledger)
    assert led.count() == t.lines.select("src_file").distinct().count()
    assert led.agg(F.sum("filas")).first()[0] >= 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_amount_rejects_by_file(spark, data_root_dir, which):
    folder = str(data_root_dir / which)
    got = jobs.amount_rejects_by_file(spark, folder)
    assert_same(got, duck(folder, AMOUNT_REJECTS_BY_FILE_SQL))
    assert got.agg(F.sum("amount_rejects")).first()[0] > 0


def test_reports_read_the_built_table(spark, data_root_dir):
    from tradeflow.plans import summary
    folder = str(data_root_dir / "sf0.001")
    work = tempfile.mkdtemp(prefix="tradeflow-built-")
    t = TableFolder(spark, folder)
    loads.full_build(t.lines, f"{work}/table", f"{work}/ledger")
    built = TableFolder(spark, folder, table=f"{work}/table", ledger=f"{work}/ledger")
    assert_same(summary.monthly_totals(built.declarations), summary.monthly_totals(t.declarations).toPandas())
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        built.declarations.where(F.col("ano") == 2020).explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(ano" in plan
