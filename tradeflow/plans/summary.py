"""Summary reports: monthly trends, headline figures, coded breakdowns, shares and sections.

Every report aggregates first and decodes after, so dictionary joins touch one
row per group.  Sums ignore nulls.  Where a report returns a top-k, the order
always ends in a key tie-break so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import ratio, round_half_up
from tradeflow.operators.decode import decode, with_chapter
from tradeflow.operators.joins import small_side
from tradeflow.plans.sql import L_CTE, WITH_DIMS, dict_join, label
from tradeflow.schema import DECODE_DICTIONARIES
from tradeflow.session import materialize


def _mes():
    """Month key ``yyyy-MM`` of ``fecha``."""
    return F.date_format("fecha", "yyyy-MM")


# Coded breakdowns of the transport, finance and classification tabs:
# (report name, column, summed metric, top-k or None for all groups).
BREAKDOWNS = [
    ("by_transport", "VIA_TRAN", "CIF_ITEM", None),
    ("by_operation", "TPO_DOCTO", "CIF_ITEM", None),
    ("by_payment_form", "FORM_PAGO", "CIF_ITEM", None),
    ("by_incoterm", "CL_COMPRA", "CIF_ITEM", None),
    ("by_fx_origin", "CODORDIV", "CIF_ITEM", None),
    ("by_regime", "REG_IMP", "CIF_ITEM", None),
    ("by_customs_office", "ADU", "CIF_ITEM", 15),
    ("by_package", "TPO_BUL1", "CIF_ITEM", 15),
    ("by_currency", "MONEDA", "CIF_ITEM", 15),
    ("by_bank", "BCO_COM", "CIF_ITEM", 15),
    ("by_unit", "MEDIDA", "CANT_MERC", 15),
]
BREAKDOWN_SPEC = {name: (col, metric, top) for name, col, metric, top in BREAKDOWNS}


def monthly_totals(decl: DataFrame) -> DataFrame:
    """CIF, quantity and CIF per unit by month (``yyyy-MM``) of dated lines.

    A month is dropped when either sum has no value or the quantity sums to 0,
    so ``cif_per_qty`` is always finite.
    """
    g = decl.where(F.col("fecha").isNotNull()).groupBy(_mes().alias("mes")).agg(
        F.sum("CIF_ITEM").alias("cif"), F.sum("CANT_MERC").alias("qty"))
    g = g.where(F.col("cif").isNotNull() & F.col("qty").isNotNull() & (F.col("qty") != 0))
    return g.select("mes", "cif", "qty", ratio(F.col("cif"), F.col("qty")).alias("cif_per_qty"))


MONTHLY_TOTALS_SQL = L_CTE + """
SELECT mes, cif, qty, cif / qty AS cif_per_qty FROM (
  SELECT strftime(fecha, '%Y-%m') AS mes, sum(CIF_ITEM) AS cif, sum(CANT_MERC) AS qty
  FROM L WHERE fecha IS NOT NULL GROUP BY 1) t
WHERE cif IS NOT NULL AND qty IS NOT NULL AND qty <> 0"""


def kpis(monthly: DataFrame) -> DataFrame:
    """Headline totals over the rows of ``monthly_totals`` (undated lines and dropped months excluded).

    ``cif_per_qty`` is 0 when the total quantity is 0; with no month all three are 0.
    """
    t = monthly.agg(F.coalesce(F.sum("cif"), F.lit(0.0)).alias("total_cif"),
                    F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"))
    return t.select("total_cif", "total_qty",
                    F.coalesce(ratio(F.col("total_cif"), F.col("total_qty")), F.lit(0.0)).alias("cif_per_qty"))


KPIS_SQL = L_CTE + """, M AS (
  SELECT * FROM (SELECT strftime(fecha, '%Y-%m') AS mes, sum(CIF_ITEM) AS cif, sum(CANT_MERC) AS qty
  FROM L WHERE fecha IS NOT NULL GROUP BY 1) t WHERE cif IS NOT NULL AND qty IS NOT NULL AND qty <> 0)
SELECT coalesce(sum(cif), 0) AS total_cif, coalesce(sum(qty), 0) AS total_qty,
  CASE WHEN coalesce(sum(qty), 0) = 0 THEN 0 ELSE sum(cif) / sum(qty) END AS cif_per_qty FROM M"""


def monthly_by_country(decl: DataFrame, dictionary: DataFrame, column: str = "PA_ORIG") -> DataFrame:
    """CIF by (month, country code as stored); null month and null code are groups; label decoded."""
    g = decl.where(F.col("CIF_ITEM").isNotNull()).groupBy(_mes().alias("mes"), F.col(column).alias("code")) \
        .agg(F.sum("CIF_ITEM").alias("cif"))
    return decode(g, "code", dictionary, DECODE_DICTIONARIES[column]).select("mes", "code", "label", "cif")


def _monthly_by_sql(column: str) -> str:
    return WITH_DIMS + f"""
SELECT g.mes, g.code, {label('d', 'g.code')} AS label, g.cif FROM (
  SELECT strftime(fecha, '%Y-%m') AS mes, {column} AS code, sum(CIF_ITEM) AS cif
  FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1, 2) g {dict_join('d', 'PAIS', 'g.code')}"""


MONTHLY_BY_ORIGIN_SQL = _monthly_by_sql("PA_ORIG")
MONTHLY_BY_ACQUISITION_SQL = _monthly_by_sql("PA_ADQ")


def year_over_year(decl: DataFrame) -> DataFrame:
    """CIF by (calendar month ``MM``, year ``yyyy``); undated lines form one (null, null) group."""
    return decl.groupBy(F.date_format("fecha", "MM").alias("month_num"),
                        F.date_format("fecha", "yyyy").alias("year")).agg(F.sum("CIF_ITEM").alias("cif"))


YEAR_OVER_YEAR_SQL = L_CTE + """
SELECT strftime(fecha, '%m') AS month_num, strftime(fecha, '%Y') AS year, sum(CIF_ITEM) AS cif FROM L GROUP BY 1, 2"""


def country_month_matrix(decl: DataFrame, dictionary: DataFrame, column: str = "PA_ORIG") -> DataFrame:
    """Long form of the country-label x month matrix of CIF, missing cells 0.

    Lines are aggregated by (code, month), decoded, and merged by label (codes
    sharing a gloss become one row).  The grid is every label present crossed
    with every month present: months come as one sorted array (bounded by the
    calendar) through a scalar subquery and are exploded per label.
    """
    base = decl.where(F.col("CIF_ITEM").isNotNull() & F.col("fecha").isNotNull() & F.col(column).isNotNull()) \
        .groupBy(F.col(column).alias("code"), _mes().alias("mes")).agg(F.sum("CIF_ITEM").alias("cif"))
    # A cell per country and month: kept once, since labels, months and cells all come from it.
    lab = materialize(decode(base, "code", dictionary, DECODE_DICTIONARIES[column])
                      .groupBy("label", "mes").agg(F.sum("cif").alias("cif")))
    months = lab.agg(F.sort_array(F.collect_set("mes")).alias("m"))
    grid = lab.select("label").distinct().withColumn("mes", F.explode(months.scalar()))
    return grid.join(lab, ["label", "mes"], "left").select(
        "label", "mes", F.coalesce("cif", F.lit(0.0)).alias("cif"))


def country_month_pivot(matrix: DataFrame) -> DataFrame:
    """Wide form of ``country_month_matrix``: one row per label, one column per month (yyyy-MM)."""
    return matrix.groupBy("label").pivot("mes").agg(F.first("cif")).na.fill(0.0)


def _matrix_sql(column: str) -> str:
    return WITH_DIMS + f""", G AS (
  SELECT {label('d', 'b.code')} AS label, b.mes, sum(b.cif) AS cif FROM (
    SELECT {column} AS code, strftime(fecha, '%Y-%m') AS mes, sum(CIF_ITEM) AS cif FROM L
    WHERE CIF_ITEM IS NOT NULL AND fecha IS NOT NULL AND {column} IS NOT NULL GROUP BY 1, 2) b
  {dict_join('d', 'PAIS', 'b.code')} GROUP BY 1, 2)
SELECT l.label, m.mes, coalesce(G.cif, 0) AS cif
FROM (SELECT DISTINCT label FROM G) l CROSS JOIN (SELECT DISTINCT mes FROM G) m
LEFT JOIN G ON G.label = l.label AND G.mes = m.mes"""


COUNTRY_MONTH_MATRIX_SQL = _matrix_sql("PA_ORIG")
COUNTRY_MONTH_MATRIX_ACQUISITION_SQL = _matrix_sql("PA_ADQ")


def breakdown(decl: DataFrame, dictionary: DataFrame, column: str, metric: str = "CIF_ITEM",
              top: int | None = None) -> DataFrame:
    """Sum of ``metric`` per value of ``column`` as stored (null is a group), decoded.

    With ``top``, only the ``top`` largest totals (ties by code, null code last).
    Codes sharing a gloss stay separate rows.
    """
    g = decl.where(F.col(metric).isNotNull()).groupBy(F.col(column).alias("code")) \
        .agg(F.sum(metric).alias("total"))
    if top:
        g = g.orderBy(F.desc("total"), F.asc_nulls_last("code")).limit(top)
    return decode(g, "code", dictionary, DECODE_DICTIONARIES[column]).select("code", "label", "total")


def breakdown_sql(column: str, metric: str, top: int | None) -> str:
    limit = f"ORDER BY total DESC, code ASC NULLS LAST LIMIT {top}" if top else ""
    return WITH_DIMS + f"""
SELECT g.code, {label('d', 'g.code')} AS label, g.total FROM (
  SELECT {column} AS code, sum({metric}) AS total FROM L WHERE {metric} IS NOT NULL GROUP BY 1 {limit}) g
  {dict_join('d', DECODE_DICTIONARIES[column], 'g.code')}"""


def breakdown_all(decl: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All eleven coded breakdowns in one scan and one shuffle.

    Each line is unpivoted into (dimension, code, value) pairs, summed with a
    map-side partial aggregation, ranked within each dimension, cut to the
    dimension's top-k, then decoded with one join on (dictionary, code).
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(col).alias("dimension"), F.col(col).alias("code"), F.col(metric).alias("v"))
        for _, col, metric, _ in BREAKDOWNS]))
    sums = decl.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull()) \
        .groupBy("dimension", "code").agg(F.sum("v").alias("total"))
    tops = F.create_map(*[x for _, col, _, top in BREAKDOWNS for x in (F.lit(col), F.lit(top or 0))])
    dicts = F.create_map(*[x for _, col, _, _ in BREAKDOWNS for x in (F.lit(col), F.lit(DECODE_DICTIONARIES[col]))])
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.desc("total"), F.asc_nulls_last("code")))
    kept = sums.withColumn("_rank", rank).where((tops[F.col("dimension")] == 0) | (F.col("_rank") <= tops[F.col("dimension")]))
    d = small_side(dictionary.select(F.col("dict_name").alias("_d"), F.col("code").alias("_c"), "gloss"))
    joined = kept.join(d, (dicts[F.col("dimension")] == F.col("_d")) & (F.trim("code") == F.col("_c")), "left")
    lab = F.coalesce("gloss", F.trim("code"))
    return joined.select("dimension", "code", lab.alias("label"), "total")


BREAKDOWN_ALL_SQL = WITH_DIMS + " " + " UNION ALL ".join(
    f"SELECT '{col}' AS dimension, * FROM (" + breakdown_sql(col, metric, top).replace(WITH_DIMS, "") + ")"
    for _, col, metric, top in BREAKDOWNS)


def grouped_sum(decl: DataFrame, metric: str = "CIF_ITEM", groups: list | None = None,
                out: str = "cif", extra: list | None = None) -> DataFrame:
    """Sum of ``metric`` and line count per group, leaving out lines where the metric is null.

    ``groups`` are column names or Column expressions; ``extra`` adds more aggregate expressions.
    """
    groups = groups or ["ano", "VIA_TRAN"]
    return decl.where(F.col(metric).isNotNull()).groupBy(*groups).agg(
        F.sum(metric).alias(out), F.count("*").alias("lines"), *(extra or []))


GROUPED_SUM_SQL = L_CTE + """
SELECT ano, VIA_TRAN, sum(CIF_ITEM) AS cif, count(*) AS lines FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1, 2"""


def cost_breakdown(decl: DataFrame) -> DataFrame:
    """Total CIF split into goods value (FOB), freight, insurance and the unexplained rest (never negative).

    FOB, freight and insurance are summed over item lines as delivered.
    """
    t = decl.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c.lower()) for c in ("FOB", "FLETE", "SEGURO", "CIF_ITEM")])
    rest = F.greatest(F.lit(0.0), F.col("cif_item") - F.col("fob") - F.col("flete") - F.col("seguro"))
    return t.select(F.col("fob"), F.col("flete"), F.col("seguro"), rest.alias("rest")).select(F.expr(
        "stack(4, 'FOB (mercancía)', fob, 'FLETE (flete)', flete, 'SEGURO (seguro)', seguro, "
        "'Diferencia CIF', rest) AS (component, amount)"))


COST_BREAKDOWN_SQL = L_CTE + """, T AS (SELECT coalesce(sum(FOB), 0) AS fob, coalesce(sum(FLETE), 0) AS flete,
  coalesce(sum(SEGURO), 0) AS seguro, coalesce(sum(CIF_ITEM), 0) AS cif FROM L)
SELECT 'FOB (mercancía)' AS component, fob AS amount FROM T UNION ALL
SELECT 'FLETE (flete)', flete FROM T UNION ALL SELECT 'SEGURO (seguro)', seguro FROM T UNION ALL
SELECT 'Diferencia CIF', greatest(0, cif - fob - flete - seguro) FROM T"""


def by_section(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """CIF by tariff section; lines whose chapter has no chapter row are dropped."""
    g = decl.where(F.col("CIF_ITEM").isNotNull()).groupBy(F.substring("ARANC_NAC", 1, 2).alias("code")) \
        .agg(F.sum("CIF_ITEM").alias("cif"))
    return with_chapter(g, hs, "inner", code_col="code").groupBy("section").agg(F.sum("cif").alias("cif"))


BY_SECTION_SQL = WITH_DIMS + """
SELECT H.section, sum(CIF_ITEM) AS cif FROM L JOIN H ON H.chapter = substr(L.ARANC_NAC, 1, 2)
WHERE CIF_ITEM IS NOT NULL GROUP BY 1"""


def product_hierarchy(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """Section / chapter description / tariff code tree of CIF with one example name per code.

    example = smallest non-null DNOMBRE of the code (code-point order), else the code.
    """
    g = decl.where(F.col("CIF_ITEM").isNotNull() & F.col("ARANC_NAC").isNotNull()).groupBy("ARANC_NAC").agg(
        F.sum("CIF_ITEM").alias("cif"), F.min("DNOMBRE").alias("_name"))
    return with_chapter(g, hs, "inner").select(
        "ARANC_NAC", "section", "hs_description",
        F.coalesce("_name", "ARANC_NAC").alias("example"), "cif")


def product_hierarchy_rollup(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """The product tree with its parent totals: one row per section (level 1), per section and chapter
    description (level 2) and per code (level 3), from one ``rollup`` over the per-code sums.

    Columns of deeper levels are null.
    """
    leaves = product_hierarchy(decl, hs)
    r = leaves.rollup("section", "hs_description", "ARANC_NAC").agg(
        F.min("example").alias("example"), F.sum("cif").alias("cif"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1)
    return r.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "level", "section", "hs_description", "ARANC_NAC", F.when(F.col("level") == 3, F.col("example")).alias("example"), "cif")


PRODUCT_HIERARCHY_SQL = WITH_DIMS + """
SELECT g.ARANC_NAC, H.section, H.hs_description, coalesce(g.nm, g.ARANC_NAC) AS example, g.cif FROM (
  SELECT ARANC_NAC, sum(CIF_ITEM) AS cif, min(DNOMBRE COLLATE "C") AS nm FROM L
  WHERE CIF_ITEM IS NOT NULL AND ARANC_NAC IS NOT NULL GROUP BY 1) g JOIN H ON H.chapter = substr(g.ARANC_NAC, 1, 2)"""

PRODUCT_HIERARCHY_ROLLUP_SQL = f"""
WITH P AS ({PRODUCT_HIERARCHY_SQL})
SELECT 3 AS level, section, hs_description, ARANC_NAC, example, cif FROM P
UNION ALL SELECT 2, section, hs_description, NULL, NULL, sum(cif) FROM P GROUP BY section, hs_description
UNION ALL SELECT 1, section, NULL, NULL, NULL, sum(cif) FROM P GROUP BY section"""


def effective_tariff(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """CIF-weighted average ad-valorem rate per section, sections with a positive rate only.

    The denominator counts every line with CIF, also those without a rate.
    """
    both = F.col("ADVAL_ALA").isNotNull() & F.col("CIF_ITEM").isNotNull()
    g = decl.groupBy(F.substring("ARANC_NAC", 1, 2).alias("code")).agg(
        F.sum(F.when(both, F.col("ADVAL_ALA") * F.col("CIF_ITEM"))).alias("num"),
        F.sum("CIF_ITEM").alias("den"))
    s = with_chapter(g, hs, "inner", code_col="code").groupBy("section").agg(
        F.sum("num").alias("num"), F.sum("den").alias("den"))
    tariff = F.when(F.col("den") > 0, F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den")).otherwise(F.lit(0.0))
    return s.select("section", tariff.alias("tariff")).where(F.col("tariff") > 0)


EFFECTIVE_TARIFF_SQL = WITH_DIMS + """
SELECT section, tariff FROM (
  SELECT H.section, CASE WHEN sum(CIF_ITEM) > 0 THEN coalesce(sum(CASE WHEN ADVAL_ALA IS NOT NULL AND CIF_ITEM IS NOT NULL
    THEN ADVAL_ALA * CIF_ITEM END), 0) / sum(CIF_ITEM) ELSE 0 END AS tariff
  FROM L JOIN H ON H.chapter = substr(L.ARANC_NAC, 1, 2) GROUP BY 1) t WHERE tariff > 0"""


def avg_price(decl: DataFrame, dictionary: DataFrame, column: str = "PA_ORIG") -> DataFrame:
    """Average CIF per unit by country code as stored: sum CIF / sum quantity, rounded to 2 decimals."""
    g = decl.where(F.col("CIF_ITEM").isNotNull()).groupBy(F.col(column).alias("code")).agg(
        F.sum("CIF_ITEM").alias("cif"), F.sum("CANT_MERC").alias("qty"))
    g = g.withColumn("avg_price", round_half_up(ratio(F.col("cif"), F.col("qty")), 2))
    return decode(g, "code", dictionary, DECODE_DICTIONARIES[column]).select("code", "label", "cif", "qty", "avg_price")


def _avg_price_sql(column: str) -> str:
    return WITH_DIMS + f"""
SELECT g.code, {label('d', 'g.code')} AS label, g.cif, g.qty,
  CASE WHEN g.qty IS NULL OR g.qty = 0 THEN NULL ELSE round(CAST(g.cif / g.qty AS DECIMAL(38, 12)), 2)::DOUBLE END AS avg_price
FROM (SELECT {column} AS code, sum(CIF_ITEM) AS cif, sum(CANT_MERC) AS qty FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1) g
{dict_join('d', 'PAIS', 'g.code')}"""


AVG_PRICE_ORIGIN_SQL = _avg_price_sql("PA_ORIG")
AVG_PRICE_ACQUISITION_SQL = _avg_price_sql("PA_ADQ")


def share_by(decl: DataFrame, key: "F.Column", top: int = 30) -> DataFrame:
    """Top groups by CIF with their share of the grand total (rows with CIF only).

    The grand total is a one-row aggregate joined in as a scalar subquery, so
    no window has to gather every group into one task.
    Columns: key, cif, total.
    """
    rows = decl.where(F.col("CIF_ITEM").isNotNull())
    g = rows.groupBy(key.alias("key")).agg(F.sum("CIF_ITEM").alias("cif"))
    total = g.agg(F.sum("cif").alias("total"))  # from the groups: the scan and shuffle are shared
    return g.orderBy(F.desc("cif"), F.asc_nulls_last("key")).limit(top).withColumn("total", total.scalar())


def share_by_origin(decl: DataFrame, dictionary: DataFrame, column: str = "PA_ORIG", top: int = 30) -> DataFrame:
    """Share of all CIF by a coded column (origin by default), top 30, percent to 2 decimals, decoded."""
    s = share_by(decl, F.col(column), top).withColumnRenamed("key", "code")
    s = s.withColumn("pct", round_half_up(F.lit(100.0) * F.col("cif") / F.col("total"), 2))
    return decode(s, "code", dictionary, DECODE_DICTIONARIES[column]).select("code", "label", "cif", "pct")


def share_sql(column: str) -> str:
    """Reference SQL of ``share_by_origin`` for any coded column."""
    return WITH_DIMS + f"""
SELECT g.code, {label('d', 'g.code')} AS label, g.cif,
  round(CAST(100 * g.cif / (SELECT sum(CIF_ITEM) FROM L WHERE CIF_ITEM IS NOT NULL) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct
FROM (SELECT {column} AS code, sum(CIF_ITEM) AS cif FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1
      ORDER BY cif DESC, code ASC NULLS LAST LIMIT 30) g {dict_join('d', DECODE_DICTIONARIES[column], 'g.code')}"""


# Coded columns the share chart offers besides the importer.
SHARE_COLUMNS = ["PA_ORIG", "PA_ADQ", "TPO_CARGA", "VIA_TRAN", "TPO_BUL1", "TPO_BUL2"]

SHARE_BY_ORIGIN_SQL = WITH_DIMS + f"""
SELECT g.code, {label('d', 'g.code')} AS label, g.cif,
  round(CAST(100 * g.cif / (SELECT sum(CIF_ITEM) FROM L WHERE CIF_ITEM IS NOT NULL) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct
FROM (SELECT PA_ORIG AS code, sum(CIF_ITEM) AS cif FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1
      ORDER BY cif DESC, code ASC NULLS LAST LIMIT 30) g {dict_join('d', 'PAIS', 'g.code')}"""


def filter_metadata(decl: DataFrame) -> DataFrame:
    """Date range of the lines for the date pickers, with dated and total line counts."""
    return decl.agg(F.min("fecha").alias("min_fecha"), F.max("fecha").alias("max_fecha"),
                    F.count("fecha").alias("dated_rows"), F.count("*").alias("all_rows"))


FILTER_METADATA_SQL = L_CTE + """
SELECT min(fecha) AS min_fecha, max(fecha) AS max_fecha, count(fecha) AS dated_rows, count(*) AS all_rows FROM L"""


def section_options(decl: DataFrame, hs: DataFrame) -> DataFrame:
    """Sections and chapter descriptions whose chapter occurs among the lines' tariff codes."""
    chapters = decl.where(F.col("ARANC_NAC").isNotNull()).select(F.substring("ARANC_NAC", 1, 2).alias("chapter")).distinct()
    return hs.join(small_side(materialize(chapters)), "chapter", "left_semi").select("section", "hs_description")


SECTION_OPTIONS_SQL = WITH_DIMS + """
SELECT section, hs_description FROM H WHERE chapter IN (SELECT DISTINCT substr(ARANC_NAC, 1, 2) FROM L WHERE ARANC_NAC IS NOT NULL)"""


def hs_options_for_section(hs: DataFrame, sections: list[str]) -> DataFrame:
    """Chapter descriptions of the chosen sections (exact match), for the cascading menu."""
    return hs.where(F.col("section").isin(list(sections))).select("hs_description").distinct()


HS_OPTIONS_FOR_SECTION_SQL = ("SELECT DISTINCT hs_description FROM hs_chapters WHERE section IN ('Textiles', 'Machines')")


def years_available(decl: DataFrame, years: list[int]) -> DataFrame:
    """The requested years that have at least one line."""
    return decl.where(F.col("ano").isin(list(years))).select("ano").distinct()


YEARS_AVAILABLE_SQL = L_CTE + "SELECT DISTINCT ano FROM L WHERE ano BETWEEN 2015 AND 2027"


def multi_year_union(decl: DataFrame, years: list[int]) -> DataFrame:
    """Lines of the requested years (missing years add nothing); on a table partitioned by ``ano`` this prunes."""
    return decl.where(F.col("ano").isin(list(years)))


def union_years(frames: list[DataFrame]) -> DataFrame:
    """Union of yearly sets by column name; columns missing in a set are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


MULTI_YEAR_UNION_SQL = L_CTE + "SELECT * FROM L WHERE ano IN (2018, 2020, 2026, 2031)"


def row_count(rows: DataFrame) -> DataFrame:
    """Number of lines, as a one-row DataFrame."""
    return rows.agg(F.count("*").alias("n"))


def distinct_values(decl: DataFrame, column: str = "MONEDA") -> DataFrame:
    """Distinct values of one column as stored (null included once)."""
    return decl.select(F.col(column).alias("v")).distinct()


DISTINCT_VALUES_SQL = L_CTE + "SELECT DISTINCT MONEDA AS v FROM L"
