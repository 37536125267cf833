"""Product reports: product text, unit prices, top products and top single transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import product_text, ratio, strip_accents
from tradeflow.operators.decode import decode, names_for_few
from tradeflow.plans.sql import L_CTE, WITH_DIMS, dict_join, label
from tradeflow.sources.dims import industry_labels

_PRODUCT_SQL = ("concat_ws(' ', coalesce(DNOMBRE, ''), coalesce(DMARCA, ''), coalesce(DVARIEDAD, ''), "
                "coalesce(DOTRO1, ''), coalesce(DOTRO2, ''), coalesce(ATR_5, ''), coalesce(ATR_6, ''))")


def with_product(decl: DataFrame) -> DataFrame:
    """Add ``producto``: the seven product fields, nulls as empty text, joined by single blanks."""
    return decl.withColumn("producto", product_text())


def product_texts(decl: DataFrame) -> DataFrame:
    return with_product(decl).select("NUMENCRIPTADO", "ARANC_NAC", "producto")


PRODUCT_TEXT_SQL = L_CTE + f"SELECT NUMENCRIPTADO, ARANC_NAC, {_PRODUCT_SQL} AS producto FROM L"


def unit_prices(decl: DataFrame) -> DataFrame:
    """CIF per unit of each line; null when either side is null, the quantity is 0, or not finite."""
    return decl.select("NUMENCRIPTADO", "ARANC_NAC", "CIF_ITEM", "CANT_MERC",
                       ratio(F.col("CIF_ITEM"), F.col("CANT_MERC")).alias("unit_price"))


UNIT_PRICE_SQL = L_CTE + """
SELECT NUMENCRIPTADO, ARANC_NAC, CIF_ITEM, CANT_MERC,
  CASE WHEN CANT_MERC = 0 OR NOT isfinite(CIF_ITEM / CANT_MERC) THEN NULL ELSE CIF_ITEM / CANT_MERC END AS unit_price FROM L"""


def plain_names(decl: DataFrame) -> DataFrame:
    """Distinct product names with accents removed (NFKD, non-ASCII dropped)."""
    names = decl.select("DNOMBRE").where(F.col("DNOMBRE").isNotNull()).distinct()
    return names.withColumn("plain", strip_accents(F.col("DNOMBRE")))


STRIP_ACCENTS_SQL = L_CTE + "SELECT DISTINCT DNOMBRE, strip_accents(DNOMBRE) AS plain FROM L WHERE DNOMBRE IS NOT NULL"


def top_products_by_lines(decl: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` product descriptions on the most lines (ties by text, code-point order)."""
    g = with_product(decl).groupBy("producto").agg(F.count("*").alias("lines"))
    return g.orderBy(F.desc("lines"), F.asc("producto")).limit(top)


TOP_PRODUCTS_FREQ_SQL = L_CTE + f"""
SELECT {_PRODUCT_SQL} AS producto, count(*) AS lines FROM L GROUP BY 1 ORDER BY lines DESC, producto COLLATE "C" LIMIT 20"""


def top_products_by_value(decl: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` product descriptions by total CIF (a group without CIF ranks last)."""
    g = with_product(decl).groupBy("producto").agg(F.sum("CIF_ITEM").alias("cif"))
    return g.orderBy(F.desc_nulls_last("cif"), F.asc("producto")).limit(top)


TOP_PRODUCTS_VALUE_SQL = L_CTE + f"""
SELECT {_PRODUCT_SQL} AS producto, sum(CIF_ITEM) AS cif FROM L GROUP BY 1
ORDER BY cif DESC NULLS LAST, producto COLLATE "C" LIMIT 20"""


def top_transactions(decl: DataFrame, dictionary: DataFrame, registry_raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` lines with the largest CIF, with decoded places, ports, transport and importer name.

    The top-k runs first (``TakeOrderedAndProject``: a bounded heap per task),
    so the dictionaries and the registry are joined to ``top`` rows only.
    """
    rows = with_product(decl).where(F.col("CIF_ITEM").isNotNull()) \
        .orderBy(F.desc("CIF_ITEM"), F.asc_nulls_last("NUMENCRIPTADO"), F.asc_nulls_last("ARANC_NAC"),
                 F.asc("producto")) \
        .limit(top) \
        .select("producto", "TPO_DOCTO", "ARANC_NAC", "NUM_UNICO_IMPORTADOR", "CIF_ITEM", "CANT_MERC",
                "DESOBS1", "DD", "CODCOMUN", "ADU", "PTO_DESEM", "PTO_EMB", "VIA_TRAN") \
        .withColumn("importer_id", F.trim("NUM_UNICO_IMPORTADOR"))
    out = names_for_few(rows, registry_raw, top, "importer_id", "importer")
    out = decode(out, "CODCOMUN", dictionary, "COMUNA", out="l_comuna", pad_to=5)
    for c, d in (("ADU", "ADUANA"), ("PTO_DESEM", "PUERTOS"), ("PTO_EMB", "PUERTOS"), ("VIA_TRAN", "TRANSPORTE")):
        out = decode(out, c, dictionary, d, out=f"l_{c.lower()}")
    return out.select(
        "producto", "TPO_DOCTO", "ARANC_NAC", "importer", "CIF_ITEM", "CANT_MERC", "DESOBS1", "DD",
        F.col("l_comuna").alias("CODCOMUN"), F.col("l_adu").alias("ADU"),
        F.col("l_pto_desem").alias("PTO_DESEM"), F.col("l_pto_emb").alias("PTO_EMB"),
        F.col("l_via_tran").alias("VIA_TRAN"))


TOP_TRANSACTIONS_SQL = WITH_DIMS + f""", T AS (
  SELECT *, {_PRODUCT_SQL} AS producto FROM L WHERE CIF_ITEM IS NOT NULL
  ORDER BY CIF_ITEM DESC, NUMENCRIPTADO, ARANC_NAC NULLS LAST, producto COLLATE "C" LIMIT 20)
SELECT T.producto, T.TPO_DOCTO, T.ARANC_NAC, coalesce(R.razon_social, trim(T.NUM_UNICO_IMPORTADOR)) AS importer,
  T.CIF_ITEM, T.CANT_MERC, T.DESOBS1, T.DD,
  coalesce(CASE WHEN c1.code IS NOT NULL THEN c1.gloss ELSE c2.gloss END, trim(T.CODCOMUN)) AS CODCOMUN,
  {label('a', 'T.ADU')} AS ADU, {label('pd', 'T.PTO_DESEM')} AS PTO_DESEM, {label('pe', 'T.PTO_EMB')} AS PTO_EMB,
  {label('v', 'T.VIA_TRAN')} AS VIA_TRAN
FROM T LEFT JOIN R ON R.rut = trim(T.NUM_UNICO_IMPORTADOR)
{dict_join('c1', 'COMUNA', 'T.CODCOMUN')}
LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = 'COMUNA') c2
  ON length(trim(T.CODCOMUN)) < 5 AND c2.code = lpad(trim(T.CODCOMUN), 5, '0')
{dict_join('a', 'ADUANA', 'T.ADU')} {dict_join('pd', 'PUERTOS', 'T.PTO_DESEM')}
{dict_join('pe', 'PUERTOS', 'T.PTO_EMB')} {dict_join('v', 'TRANSPORTE', 'T.VIA_TRAN')}"""


def industry_label(decl: DataFrame, headings: DataFrame) -> DataFrame:
    """Industry of every distinct tariff code by its 4-digit heading (default label when unknown)."""
    return industry_labels(decl, headings, "ARANC_NAC")


INDUSTRY_LABEL_SQL = L_CTE + """
SELECT c.ARANC_NAC, substr(c.ARANC_NAC, 1, 4) AS heading, coalesce(h.industry, 'Industria Desconocida') AS industry
FROM (SELECT DISTINCT ARANC_NAC FROM L WHERE ARANC_NAC IS NOT NULL) c
LEFT JOIN industry_headings h ON h.heading = substr(c.ARANC_NAC, 1, 4)"""
