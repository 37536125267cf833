"""Report bundles: every report of one dashboard tab over one filtered input.

The filtered declarations are stored once, with only the columns that the tab's reports use, and every
report reads that copy: a tab costs one scan of the table plus small aggregates.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.filters import ImportFilter
from tradeflow.plans import distributions, geo, importers, products, summary
from tradeflow.schema import PRODUCT_COLUMNS
from tradeflow.session import stage

PRODUCT = " ".join(PRODUCT_COLUMNS)
TRANSACTION = (f"{PRODUCT} NUMENCRIPTADO ARANC_NAC CIF_ITEM CANT_MERC TPO_DOCTO NUM_UNICO_IMPORTADOR DESOBS1 DD CODCOMUN ADU "
               "PTO_DESEM PTO_EMB VIA_TRAN")


@dataclass
class Dimensions:
    """The dimension tables the reports decode with."""

    dictionary: DataFrame
    hs: DataFrame
    registry: DataFrame
    registry_raw: DataFrame
    comuna_places: DataFrame
    port_places: DataFrame

    @classmethod
    def of(cls, tables) -> "Dimensions":
        """The dimension tables of a ``TableFolder``."""
        return cls(tables.dictionary, tables.hs, tables.registry, tables.registry_raw,
                   tables.read("comuna_places"), tables.read("port_places"))


def _breakdown(column: str, metric: str, top: int | None, decl: DataFrame, dims: Dimensions) -> DataFrame:
    return summary.breakdown(decl, dims.dictionary, column, metric, top)


def _reports() -> dict[str, tuple[str, Callable[[DataFrame, Dimensions], DataFrame]]]:
    """Every report by name: the columns it reads, and how it is made."""
    r: dict[str, tuple[str, Callable[[DataFrame, Dimensions], DataFrame]]] = {
        "monthly_totals": ("fecha CIF_ITEM CANT_MERC", lambda d, x: summary.monthly_totals(d)),
        "kpis": ("fecha CIF_ITEM CANT_MERC", lambda d, x: summary.kpis(summary.monthly_totals(d))),
        "year_over_year": ("fecha CIF_ITEM", lambda d, x: summary.year_over_year(d)),
        "price_histogram": ("PA_ORIG CIF_ITEM CANT_MERC", lambda d, x: distributions.price_histogram(d, top=5000)),
        "share_by_importer": ("NUM_UNICO_IMPORTADOR CIF_ITEM", lambda d, x: importers.share_by_importer(d, x.registry_raw)),
        "importer_concentration": ("NUM_UNICO_IMPORTADOR CIF_ITEM", lambda d, x: importers.importer_concentration(d, x.registry_raw)),
        "matched_importer_count": ("NUM_UNICO_IMPORTADOR", lambda d, x: importers.matched_importer_count(d, x.registry)),
        "monthly_by_origin": ("fecha PA_ORIG CIF_ITEM", lambda d, x: summary.monthly_by_country(d, x.dictionary, "PA_ORIG")),
        "monthly_by_acquisition": ("fecha PA_ADQ CIF_ITEM", lambda d, x: summary.monthly_by_country(d, x.dictionary, "PA_ADQ")),
        "country_month_matrix": ("fecha PA_ORIG CIF_ITEM", lambda d, x: summary.country_month_matrix(d, x.dictionary, "PA_ORIG")),
        "country_month_matrix_acquisition": ("fecha PA_ADQ CIF_ITEM", lambda d, x: summary.country_month_matrix(d, x.dictionary, "PA_ADQ")),
        "price_box_origin": ("PA_ORIG CIF_ITEM CANT_MERC", lambda d, x: distributions.price_box_origin(d, x.dictionary, top_prices=10000)),
        "by_section": ("ARANC_NAC CIF_ITEM", lambda d, x: summary.by_section(d, x.hs)),
        "top_products_freq": (PRODUCT, lambda d, x: products.top_products_by_lines(d)),
        "top_products_value": (f"{PRODUCT} CIF_ITEM", lambda d, x: products.top_products_by_value(d)),
        "product_hierarchy": ("ARANC_NAC DNOMBRE CIF_ITEM", lambda d, x: summary.product_hierarchy(d, x.hs)),
        "port_volume_map": ("PTO_EMB PTO_DESEM CIF_ITEM", lambda d, x: geo.port_volume_map(d, x.dictionary, x.port_places)),
        "port_flows": ("PTO_EMB PTO_DESEM CIF_ITEM", lambda d, x: geo.port_flows(d, x.dictionary)),
        "port_matrix": ("PTO_EMB PTO_DESEM CIF_ITEM", lambda d, x: geo.port_matrix(d, x.dictionary)),
        "comuna_map": ("CODCOMUN CIF_ITEM CANT_MERC", lambda d, x: geo.comuna_map(d, x.dictionary, x.comuna_places)),
        "top_transactions": (TRANSACTION, lambda d, x: products.top_transactions(d, x.dictionary, x.registry_raw)),
        "avg_price_origin": ("PA_ORIG CIF_ITEM CANT_MERC", lambda d, x: summary.avg_price(d, x.dictionary, "PA_ORIG")),
        "avg_price_acquisition": ("PA_ADQ CIF_ITEM CANT_MERC", lambda d, x: summary.avg_price(d, x.dictionary, "PA_ADQ")),
        "matched_importers": ("NUM_UNICO_IMPORTADOR", lambda d, x: importers.matched_importers(d, x.registry)),
        "cost_breakdown": ("CIF_ITEM FOB FLETE SEGURO", lambda d, x: summary.cost_breakdown(d)),
        "effective_tariff": ("ARANC_NAC CIF_ITEM ADVAL_ALA", lambda d, x: summary.effective_tariff(d, x.hs)),
        "dispatch_days": ("FECACEP FEC_ALMAC", lambda d, x: distributions.dispatch_days(d)),
    }
    for name, col, metric, top in summary.BREAKDOWNS:
        r[name] = (f"{col} {metric}", functools.partial(_breakdown, col, metric, top))
    return r


# Reports shown on each tab of the dashboard.
TABS = {
    "Resumen": ["monthly_totals", "kpis", "year_over_year", "price_histogram", "share_by_importer",
                "importer_concentration", "matched_importer_count"],
    "Paises": ["monthly_by_origin", "monthly_by_acquisition", "country_month_matrix",
               "country_month_matrix_acquisition", "price_box_origin"],
    "Productos": ["by_section", "top_products_freq", "top_products_value", "product_hierarchy"],
    "Transporte y Rutas": ["by_transport", "by_customs_office", "by_operation", "by_package",
                           "port_volume_map", "port_flows", "port_matrix"],
    "Geografía": ["comuna_map", "port_volume_map"],
    "Tablas": ["top_products_freq", "top_products_value", "top_transactions", "avg_price_origin",
               "avg_price_acquisition", "matched_importers"],
    "Financiero": ["by_currency", "by_payment_form", "by_incoterm", "by_fx_origin", "cost_breakdown"],
    "Clasificación": ["by_regime", "by_unit", "by_bank", "effective_tariff", "dispatch_days"],
}


@dataclass
class TabReports:
    tab: str
    reports: dict[str, DataFrame]
    shared: DataFrame


def tab_reports(tab: str, decl: DataFrame, dims: Dimensions, flt: ImportFilter | None = None) -> TabReports:
    """All reports of ``tab`` over the lines kept by ``flt`` (all lines when None), sharing one filtered copy."""
    rows = flt.apply(decl, dims.dictionary, dims.hs) if flt is not None else decl
    every = {name: r for name, r in _reports().items() if name in TABS[tab]}
    used = {c for columns, _ in every.values() for c in columns.split()}
    shared = stage(rows.select(*[c for c in rows.columns if c in used]), "tab")
    return TabReports(tab, {name: every[name][1](shared, dims) for name in TABS[tab]}, shared)


def tab_measures(bundle: TabReports) -> DataFrame:
    """Every figure of a tab on a row of its own: report, mes, code, label, measure, value.

    For tabs whose reports are keyed by month, code and label, such as 'Paises'; a key that a report lacks
    is null, and each of its numeric columns is a measure.
    """
    keys = ["mes", "code", "label"]

    def long(name: str, report: DataFrame) -> DataFrame:
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
        return report.select(F.lit(name).alias("report"), *[(F.col(k) if k in report.columns else F.lit(None)).cast("string").alias(k) for k in keys],
                             F.explode(F.array(*measures)).alias("m")).select("report", *keys, "m.*")

    return functools.reduce(DataFrame.unionByName, (long(name, report) for name, report in bundle.reports.items()))


def write_tab(bundle: TabReports, path: str) -> DataFrame:
    """Write every row of every report of the tab in long form to ``path``; return the written table.

    Columns: tab, report, row -- the report row as JSON text (its columns in
    order, nulls kept), so reports of different shapes share one table that a
    dashboard or a check reads report by report (the table is partitioned by
    report).  All reports go out in one write over the shared filtered copy;
    each report is a small aggregate or a bounded top-k, so the union is small.
    """
    parts = [df.select(F.lit(bundle.tab).alias("tab"), F.lit(name).alias("report"),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                 {"ignoreNullFields": "false"}).alias("row"))
             for name, df in bundle.reports.items()]
    functools.reduce(DataFrame.unionByName, parts).write.mode("overwrite").partitionBy("report").parquet(path)
    return bundle.shared.sparkSession.read.parquet(path).select("tab", "report", "row")

