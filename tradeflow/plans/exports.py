"""Exports: a decoded detail extract to CSV, and the taxpayer registry extracts to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode, importer_names, names_for_few
from tradeflow.operators.topk import NULLS_LAST, text_rank, top_rows
from tradeflow.plans.sql import WITH_DIMS, dict_join, label
from tradeflow.session import materialize, stage

EXPORT_COLUMNS = ["DD", "ARANC_NAC", "importer", "CIF_ITEM", "CANT_MERC", "PA_ORIG", "PA_ADQ", "CODCOMUN",
                  "VIA_TRAN", "DNOMBRE", "DMARCA"]
# The wide (spreadsheet) variant adds these decoded columns.
WIDE_EXTRA = {"TPO_DOCTO": "OPERACION", "PTO_EMB": "PUERTOS", "PTO_DESEM": "PUERTOS", "ADU": "ADUANA"}


def export_order() -> list:
    return [F.asc_nulls_last("fecha"), F.asc_nulls_last("NUMENCRIPTADO"), F.asc_nulls_last("ARANC_NAC"),
            F.desc_nulls_last("CIF_ITEM"), F.asc_nulls_last("CANT_MERC"), F.asc_nulls_last("DNOMBRE"),
            F.asc_nulls_last("DMARCA")]


def export_ranks() -> list:
    """Numbers that grow along ``export_order``: the date, then the beginning of the declaration number."""
    return [F.coalesce(F.unix_date("fecha"), F.lit(NULLS_LAST)), text_rank(F.col("NUMENCRIPTADO"))]


def declaration_export(decl: DataFrame, dictionary: DataFrame, registry_raw: DataFrame, path: str,
                       limit: int = 50_000, wide: bool = False) -> DataFrame:
    """Write up to ``limit`` lines (fixed order) with decoded countries, comuna, transport and importer names.

    The ordered limit runs first (see ``operators.topk.top_rows``), so the decoding
    joins and the registry lookup touch at most ``limit`` rows; the result is
    kept once (checkpoint) and written as one UTF-8 CSV file with a header.
    Returns the exported rows.
    """
    top = top_rows(decl, export_order(), limit, export_ranks()).withColumn("importer_id", F.trim("NUM_UNICO_IMPORTADOR"))
    rows = materialize(_decoded(names_for_few(top, registry_raw, limit, "importer_id", "importer"), dictionary, wide))
    rows.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return rows


def export_all_declarations(decl: DataFrame, dictionary: DataFrame, registry: DataFrame, path: str) -> DataFrame:
    """Write every line with the fifteen decoded columns of the wide export, as UTF-8 CSV files with a header.

    ``path`` must not exist yet.  Each task writes its own file, so no step gathers the lines.
    Returns the exported rows.
    """
    lines = decl.withColumn("importer_id", F.trim("NUM_UNICO_IMPORTADOR"))
    rows = stage(_decoded(importer_names(lines, registry, "importer_id", "importer"), dictionary, wide=True), "export")
    rows.write.option("header", True).option("encoding", "UTF-8").csv(path)
    return rows


def _decoded(out: DataFrame, dictionary: DataFrame, wide: bool) -> DataFrame:
    """The columns of an export, codes as their labels; ``out`` has the importer's name already."""
    out = decode(out, "PA_ORIG", dictionary, "PAIS", out="l_orig")
    out = decode(out, "PA_ADQ", dictionary, "PAIS", out="l_adq")
    out = decode(out, "CODCOMUN", dictionary, "COMUNA", out="l_comuna", pad_to=5)
    out = decode(out, "VIA_TRAN", dictionary, "TRANSPORTE", out="l_via")
    extra = []
    if wide:
        for c, d in WIDE_EXTRA.items():
            out = decode(out, c, dictionary, d, out=f"l_{c.lower()}")
            extra.append(F.col(f"l_{c.lower()}").alias(c))
    return out.select(
        "DD", "ARANC_NAC", "importer", "CIF_ITEM", "CANT_MERC", F.col("l_orig").alias("PA_ORIG"),
        F.col("l_adq").alias("PA_ADQ"), F.col("l_comuna").alias("CODCOMUN"), F.col("l_via").alias("VIA_TRAN"),
        "DNOMBRE", "DMARCA", *extra)


DECLARATION_EXPORT_SQL = WITH_DIMS + f""", T AS (SELECT * FROM L ORDER BY fecha ASC NULLS LAST, NUMENCRIPTADO,
  ARANC_NAC ASC NULLS LAST, CIF_ITEM DESC NULLS LAST, CANT_MERC ASC NULLS LAST, DNOMBRE ASC NULLS LAST,
  DMARCA ASC NULLS LAST LIMIT 50000)
SELECT T.DD, T.ARANC_NAC, coalesce(R.razon_social, trim(T.NUM_UNICO_IMPORTADOR)) AS importer, T.CIF_ITEM, T.CANT_MERC,
  {label('o', 'T.PA_ORIG')} AS PA_ORIG, {label('a', 'T.PA_ADQ')} AS PA_ADQ,
  coalesce(CASE WHEN c1.code IS NOT NULL THEN c1.gloss ELSE c2.gloss END, trim(T.CODCOMUN)) AS CODCOMUN,
  {label('v', 'T.VIA_TRAN')} AS VIA_TRAN, T.DNOMBRE, T.DMARCA
FROM T LEFT JOIN R ON R.rut = trim(T.NUM_UNICO_IMPORTADOR)
{dict_join('o', 'PAIS', 'T.PA_ORIG')} {dict_join('a', 'PAIS', 'T.PA_ADQ')} {dict_join('c1', 'COMUNA', 'T.CODCOMUN')}
LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = 'COMUNA') c2
  ON length(trim(T.CODCOMUN)) < 5 AND c2.code = lpad(trim(T.CODCOMUN), 5, '0')
{dict_join('v', 'TRANSPORTE', 'T.VIA_TRAN')}"""

DECLARATION_EXPORT_WIDE_SQL = WITH_DIMS + f"""
SELECT L.DD, L.ARANC_NAC, coalesce(R.razon_social, trim(L.NUM_UNICO_IMPORTADOR)) AS importer, L.CIF_ITEM, L.CANT_MERC,
  {label('o', 'L.PA_ORIG')} AS PA_ORIG, {label('a', 'L.PA_ADQ')} AS PA_ADQ,
  coalesce(CASE WHEN c1.code IS NOT NULL THEN c1.gloss ELSE c2.gloss END, trim(L.CODCOMUN)) AS CODCOMUN,
  {label('v', 'L.VIA_TRAN')} AS VIA_TRAN, L.DNOMBRE, L.DMARCA, {label('t', 'L.TPO_DOCTO')} AS TPO_DOCTO,
  {label('e', 'L.PTO_EMB')} AS PTO_EMB, {label('d', 'L.PTO_DESEM')} AS PTO_DESEM, {label('u', 'L.ADU')} AS ADU
FROM L LEFT JOIN R ON R.rut = trim(L.NUM_UNICO_IMPORTADOR)
{dict_join('o', 'PAIS', 'L.PA_ORIG')} {dict_join('a', 'PAIS', 'L.PA_ADQ')} {dict_join('c1', 'COMUNA', 'L.CODCOMUN')}
LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = 'COMUNA') c2
  ON length(trim(L.CODCOMUN)) < 5 AND c2.code = lpad(trim(L.CODCOMUN), 5, '0')
{dict_join('v', 'TRANSPORTE', 'L.VIA_TRAN')} {dict_join('t', 'OPERACION', 'L.TPO_DOCTO')}
{dict_join('e', 'PUERTOS', 'L.PTO_EMB')} {dict_join('d', 'PUERTOS', 'L.PTO_DESEM')} {dict_join('u', 'ADUANA', 'L.ADU')}"""


def export_extracts(extracts: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named extract as Parquet below ``folder``; returns name -> path."""
    paths = {}
    for name, df in extracts.items():
        paths[name] = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def taxpayer_extracts(registry: DataFrame, activities: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """Names of every registry row, every activity row, and the current addresses (vigencia exactly 'S')."""
    return {
        "names": registry.select("rut", "dv", "razon_social"),
        "activities": activities.select("rut", "dv", "desc_actividad_economica"),
        "addresses": addresses.where(F.col("vigencia") == "S").select("rut", "dv", "comuna", "calle", "numero", "ciudad"),
    }


TAXPAYER_EXTRACT_EXPORT_SQL = """
SELECT rut, dv, comuna, calle, numero, ciudad FROM taxpayer_addresses WHERE vigencia = 'S'"""
