"""Entry points ``job(spark, folder)``: read the tables of ``folder`` and run one report or job.

``folder`` holds one ``<table>.parquet`` per table (import_lines, code_glosses,
hs_chapters, importer_registry, ...).  Each function returns a DataFrame; jobs
that write (loads, exports) write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce as _reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F

from tradeflow.operators.filters import ImportFilter
from tradeflow.plans import activities as _act
from tradeflow.plans import chapter_suggestions as _chap
from tradeflow.plans import corrections as _corr
from tradeflow.plans import distributions as _dist
from tradeflow.plans import exports as _exp
from tradeflow.plans import geo as _geo
from tradeflow.plans import importers as _imp
from tradeflow.plans import loads as _loads
from tradeflow.plans import lookups as _lk
from tradeflow.plans import packages as _pack
from tradeflow.plans import products as _prod
from tradeflow.plans import searches as _s
from tradeflow.plans import summary
from tradeflow.session import new_work_dir
from tradeflow.schema import LAYOUT, LINE_COLUMNS
from tradeflow.sources import dims as _dims
from tradeflow.sources.delivered_lines import split_lines
from tradeflow.sources.tables import TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    """The folder's tables as they are now; every report lists the files anew."""
    return TableFolder(spark, folder)


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.monthly_totals(_t(spark, folder).declarations)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return summary.kpis(summary.monthly_totals(_t(spark, folder).declarations))


def monthly_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.monthly_by_country(t.declarations, t.dictionary, "PA_ORIG")


def monthly_by_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.monthly_by_country(t.declarations, t.dictionary, "PA_ADQ")


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return summary.year_over_year(_t(spark, folder).declarations)


def country_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.country_month_matrix(t.declarations, t.dictionary, "PA_ORIG")


def country_month_matrix_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.country_month_matrix(t.declarations, t.dictionary, "PA_ADQ")


def _breakdown(name: str):
    column, metric, top = summary.BREAKDOWN_SPEC[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = _t(spark, folder)
        return summary.breakdown(t.declarations, t.dictionary, column, metric, top)

    job.__name__ = name
    job.__doc__ = f"{'Top %d' % top if top else 'All'} values of {column} by total {metric}, decoded."
    return job


by_transport = _breakdown("by_transport")
by_operation = _breakdown("by_operation")
by_payment_form = _breakdown("by_payment_form")
by_incoterm = _breakdown("by_incoterm")
by_fx_origin = _breakdown("by_fx_origin")
by_regime = _breakdown("by_regime")
by_customs_office = _breakdown("by_customs_office")
by_package = _breakdown("by_package")
by_currency = _breakdown("by_currency")
by_bank = _breakdown("by_bank")
by_unit = _breakdown("by_unit")


def breakdown_all(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.breakdown_all(t.declarations, t.dictionary)


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    return summary.grouped_sum(_t(spark, folder).declarations, "CIF_ITEM", ["ano", "VIA_TRAN"])


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return summary.cost_breakdown(_t(spark, folder).declarations)


def by_section(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.by_section(t.declarations, t.hs)


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.product_hierarchy(t.declarations, t.hs)


def product_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.product_hierarchy_rollup(t.declarations, t.hs)


def effective_tariff(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.effective_tariff(t.declarations, t.hs)


def avg_price_origin(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.avg_price(t.declarations, t.dictionary, "PA_ORIG")


def avg_price_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.avg_price(t.declarations, t.dictionary, "PA_ADQ")


def share_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.share_by_origin(t.declarations, t.dictionary, "PA_ORIG")


def _share(column: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = _t(spark, folder)
        return summary.share_by_origin(t.declarations, t.dictionary, column)

    job.__name__ = f"share_by_{column.lower()}"
    job.__doc__ = f"Share of all CIF by {column}, top 30, decoded."
    return job


share_by_acquisition = _share("PA_ADQ")
share_by_cargo_type = _share("TPO_CARGA")
share_by_transport = _share("VIA_TRAN")
share_by_package = _share("TPO_BUL1")
share_by_second_package = _share("TPO_BUL2")


def filter_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return summary.filter_metadata(_t(spark, folder).declarations)


def section_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summary.section_options(t.declarations, t.hs)


def hs_options_for_section(spark: SparkSession, folder: str) -> DataFrame:
    return summary.hs_options_for_section(_t(spark, folder).hs, ["Textiles", "Machines"])


def years_available(spark: SparkSession, folder: str) -> DataFrame:
    return summary.years_available(_t(spark, folder).declarations, list(range(2015, 2028)))


def multi_year_union(spark: SparkSession, folder: str) -> DataFrame:
    return summary.multi_year_union(_t(spark, folder).declarations, [2018, 2020, 2026, 2031])


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return summary.distinct_values(_t(spark, folder).declarations, "MONEDA")


# ---- products -------------------------------------------------------------------------------


def product_text(spark: SparkSession, folder: str) -> DataFrame:
    return _prod.product_texts(_t(spark, folder).declarations)


def unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return _prod.unit_prices(_t(spark, folder).declarations)


def strip_accents(spark: SparkSession, folder: str) -> DataFrame:
    return _prod.plain_names(_t(spark, folder).declarations)


def top_products_freq(spark: SparkSession, folder: str) -> DataFrame:
    return _prod.top_products_by_lines(_t(spark, folder).declarations)


def top_products_value(spark: SparkSession, folder: str) -> DataFrame:
    return _prod.top_products_by_value(_t(spark, folder).declarations)


def top_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _prod.top_transactions(t.declarations, t.dictionary, t.registry_raw)


def industry_label(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _prod.industry_label(t.declarations, t.read("industry_headings"))


def tariff_chapter_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest chapters for the lines since 2026, learned from all earlier ones."""
    t = _t(spark, folder)
    return _chap.chapter_suggestions(t.declarations, t.hs, _dt.date(2026, 1, 1))


# ---- importers ------------------------------------------------------------------------------

def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).registry


def importer_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _imp.importer_names(t.declarations, t.registry)


def matched_importers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _imp.matched_importers(t.declarations, t.registry)


def matched_importer_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _imp.matched_importer_count(t.declarations, t.registry)


def registry_search(spark: SparkSession, folder: str) -> DataFrame:
    return _imp.registry_search(_t(spark, folder).registry, "0012")


def registry_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search index of the registry and look several terms up in it."""
    path = f"{new_work_dir(spark, 'registry_index')}/grams"
    _imp.write_search_index(_t(spark, folder).registry, path)
    found = [_imp.indexed_search(spark, path, term).select(_F.lit(term).alias("term"), "*") for term in ("0012", "so", "Ltda")]
    return _reduce(DataFrame.unionByName, found)


def share_by_importer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _imp.share_by_importer(t.declarations, t.registry_raw)


def importer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _imp.importer_concentration(t.declarations, t.registry_raw)


def normalise_rut(spark: SparkSession, folder: str) -> DataFrame:
    return _imp.normalised_ids(_t(spark, folder).declarations)


# ---- dimensions and lookups -----------------------------------------------------------------

def code_dictionary_load(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).dictionary


def dictionary_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _dims.dictionary_refresh_merge(_t(spark, folder).read("code_glosses"))


def hs_category_load(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).hs


def place_coordinates_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dims.place_coordinates(t.read("comuna_places"), t.read("port_places"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _lk.decode_codes(t.declarations, t.dictionary)


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _lk.decode_codes(t.declarations, t.dictionary, strict=True)


def decode_comuna_padded(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _lk.decode_comuna_padded(t.declarations, t.dictionary)


def dict_reverse_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _lk.dict_reverse_lookup(_t(spark, folder).dictionary, "PAIS", " quí ".strip())


def decode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _lk.decode_coverage(t.declarations, t.dictionary)


def hs_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _lk.hs_join(t.declarations, t.hs)


# ---- maps and flows -------------------------------------------------------------------------


def comuna_map(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _geo.comuna_map(t.declarations, t.dictionary, t.read("comuna_places"))


def port_volume_map(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _geo.port_volume_map(t.declarations, t.dictionary, t.read("port_places"))


def port_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _geo.port_flows(t.declarations, t.dictionary)


def port_flow_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _geo.port_flow_nodes(_geo.port_flows(t.declarations, t.dictionary))


def port_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _geo.port_matrix(t.declarations, t.dictionary)


# ---- searches -------------------------------------------------------------------------------




def filter_tariff_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return _s.search(_t(spark, folder).declarations, ImportFilter(tariff_prefixes="01, 4 ,,"))


def filter_importer(spark: SparkSession, folder: str) -> DataFrame:
    return _s.search(_t(spark, folder).declarations, ImportFilter(importer="6000001, 59871204"))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    flt = ImportFilter(date_from=(1, 3, 2019), date_to=(31, 8, 2020))
    return _s.search(_t(spark, folder).declarations, flt)


def filter_product_terms(spark: SparkSession, folder: str) -> DataFrame:
    return _s.search(_t(spark, folder).declarations, ImportFilter(product="zor, ÑA ,"))


def filter_origin_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _s.lookup_search(t.declarations, t.dictionary, "PA_ORIG", "quil, 999")


def filter_acquisition_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _s.lookup_search(t.declarations, t.dictionary, "PA_ADQ", "ña, 64")


def filter_comuna_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _s.lookup_search(t.declarations, t.dictionary, "CODCOMUN", "tequi")


def filter_section_hs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _s.section_search(t.declarations, t.hs, ["Textiles", "Base metals"])


def drill_down_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    value = _s.drill_value_of(t.dictionary, "TRANSPORTE", "4")
    return _s.drill_search(t.declarations, t.dictionary, "VIA_TRAN", value)


def filter_combined(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    flt = ImportFilter(tariff_prefixes="84,85", importer="5987",
                       date_from=_dt.date(2020, 1, 1), date_to=_dt.date(2025, 12, 31),
                       product="o", origin="999, ve")
    return _s.search(t.declarations, flt, t.dictionary, t.hs)


def raw_select(spark: SparkSession, folder: str) -> DataFrame:
    return _s.raw_select(_t(spark, folder).declarations, _F.col("VIA_TRAN") == "4",
                         ["DD", "ARANC_NAC", "NUM_UNICO_IMPORTADOR", "CIF_ITEM", "CANT_MERC"])


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    flt = ImportFilter(tariff_prefixes="84", date_from=_dt.date(2024, 1, 1), date_to=_dt.date(2024, 12, 31))
    return summary.row_count(flt.apply(_t(spark, folder).declarations))


# ---- distributions --------------------------------------------------------------------------


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _dist.price_histogram(_t(spark, folder).declarations, top=5000)


def price_histogram_full(spark: SparkSession, folder: str) -> DataFrame:
    return _dist.price_histogram(_t(spark, folder).declarations, top=None)


def price_box_origin(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dist.price_box_origin(t.declarations, t.dictionary, top_prices=10000)


def price_box_origin_full(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dist.price_box_origin(t.declarations, t.dictionary, top_prices=None)


def dispatch_days(spark: SparkSession, folder: str) -> DataFrame:
    return _dist.dispatch_days(_t(spark, folder).declarations)


def unit_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dist.unit_price_quantiles_approx(t.declarations, t.dictionary)


# ---- loads ----------------------------------------------------------------------------------


def declarations_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the partitioned table and ledger from every raw line; return the table's rows."""
    t = _t(spark, folder)
    work = new_work_dir(spark, "full_build")
    _loads.full_build(t.lines, f"{work}/table", f"{work}/ledger")
    return _loads.read_table(spark, f"{work}/table")


def amount_rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return _loads.amount_rejects_by_file(_t(spark, folder).lines)


def pending_files_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _loads.pending_files(_loads.file_listing(t.lines), t.read("load_ledger"))


def declarations_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Start from the table of already-loaded deliveries and the folder's ledger, then load the pending ones."""
    t = _t(spark, folder)
    work = new_work_dir(spark, "incremental")
    table, ledger = f"{work}/table", f"{work}/ledger"
    given = t.read("load_ledger").select("archivo", "mtime", "filas", "procesado",
                                         _F.lit(None).cast("long").alias("amount_rejects"))
    _loads.append_ledger(given, ledger, "given")
    pending = _loads.pending_files(_loads.file_listing(t.lines), given)
    base = _loads.deliveries_of(t.lines, pending, keep=False)
    _loads.write_table(_loads.declarations(base), table)
    _loads.incremental_load(t.lines, table, ledger)
    return _loads.read_table(spark, table, ledger)


def date_replacement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _corr.date_replacements(_t(spark, folder).declarations)


def full_layout_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lines delivered as text with all their fields, and return the table."""
    t = _t(spark, folder)
    work = new_work_dir(spark, "full_layout")
    more = ["line_id", *[c for c in LAYOUT if c not in LINE_COLUMNS]]
    lines = split_lines(t.read("delivery_text")).withColumn("line_id", _F.col("line_id").cast("string"))
    _loads.full_build(lines, f"{work}/table", f"{work}/ledger", more=more)
    return _loads.read_table(spark, f"{work}/table", f"{work}/ledger", more=more)


def package_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _pack.package_manifest(split_lines(t.read("delivery_text")), t.dictionary)


# ---- activities ---------------------------------------------------------------------------

def _mapping(t: TableFolder) -> DataFrame:
    return _act.activity_section_mapping(t.read("taxpayer_activities"), t.hs, t.read("section_keywords"))


def activity_section_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mapping, write it as a table, return the table."""
    t = _t(spark, folder)
    return _act.write_mapping(_mapping(t), f"{new_work_dir(spark, 'activity_mapping')}/mapping")


def importer_activity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Imports of every firm beside the sections of its declared activities."""
    t = _t(spark, folder)
    return _act.importer_activity_check(t.declarations, t.hs, t.read("taxpayer_activities"), activity_section_mapping(spark, folder))


def activity_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _act.activity_match_stats(_mapping(_t(spark, folder)))


# ---- quality ------------------------------------------------------------------------------

def table_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    from tradeflow.operators.quality import profile
    from tradeflow.schema import EXPECTED_PROFILE_COLUMNS
    return profile(_t(spark, folder).read("import_lines"), EXPECTED_PROFILE_COLUMNS)


# ---- exports ------------------------------------------------------------------------------


def declaration_export(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    path = f"{new_work_dir(spark, 'declaration_export')}/csv"
    return _exp.declaration_export(t.declarations, t.dictionary, t.registry_raw, path)


def declaration_export_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    path = f"{new_work_dir(spark, 'declaration_export_wide')}/csv"
    return _exp.export_all_declarations(t.declarations, t.dictionary, t.registry, path)


def taxpayer_extract_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three extracts; return the current-address extract as written."""
    t = _t(spark, folder)
    ex = _exp.taxpayer_extracts(t.registry_raw, t.read("taxpayer_activities"), t.read("taxpayer_addresses"))
    paths = _exp.export_extracts(ex, new_work_dir(spark, "taxpayer_extracts"))
    return spark.read.parquet(paths["addresses"])


# ---- tab bundles --------------------------------------------------------------------------

def _dims_of(t: TableFolder):
    from tradeflow.plans.bundles import Dimensions
    return Dimensions.of(t)


def report_tab_bundle(spark: SparkSession, folder: str, tab: str = "Resumen") -> DataFrame:
    """Run every report of a tab over the shared filtered lines; one summary row per report (rows, columns)."""
    from tradeflow.plans.bundles import tab_reports
    t = _t(spark, folder)
    bundle = tab_reports(tab, t.declarations, _dims_of(t))
    summary_rows = [(tab, name, df.count(), ",".join(df.columns)) for name, df in bundle.reports.items()]
    return spark.createDataFrame(summary_rows, "tab string, report string, rows long, columns string")


def report_tab_bundle_rows(spark: SparkSession, folder: str, tab: str = "Resumen") -> DataFrame:
    """Every row of every report of a tab, in long form (tab, report, row as JSON), written once as a table."""
    from tradeflow.plans.bundles import tab_reports, write_tab
    t = _t(spark, folder)
    return write_tab(tab_reports(tab, t.declarations, _dims_of(t)), new_work_dir(spark, "tab_bundle"))


def filtered_country_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of the countries tab for machinery (chapters 84 and 85) imported from 2020 to 2025."""
    from tradeflow.plans.bundles import tab_measures, tab_reports
    t = _t(spark, folder)
    chosen = ImportFilter(tariff_prefixes="84,85", date_from=_dt.date(2020, 1, 1), date_to=_dt.date(2025, 12, 31))
    return tab_measures(tab_reports("Paises", t.declarations, _dims_of(t), chosen))
