"""Dimension tables: code dictionaries, tariff chapters, importer registry, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import parse_plain_decimal
from tradeflow.schema import UNKNOWN_INDUSTRY


def code_dictionary(code_glosses: DataFrame, origin: str = "book") -> DataFrame:
    """Dictionaries in use: one gloss per (dictionary, trimmed code).

    Only rows of the workbook in use (``origin``) count.  Codes are trimmed;
    empty codes are dropped.  A later sheet row corrects an earlier one, so the
    gloss of the highest ``sheet_row`` wins (kept as stored, possibly null).
    """
    rows = (code_glosses.where(F.col("origin") == origin)
            .select("dict_name", F.trim("code").alias("code"), "gloss", "sheet_row")
            .where(F.col("code") != ""))
    latest = F.max(F.struct("sheet_row", "gloss"))
    return rows.groupBy("dict_name", "code").agg(latest["gloss"].alias("gloss"))


def dictionary_refresh_merge(code_glosses: DataFrame) -> DataFrame:
    """Add newly fetched sheets (origin 'web') whose dictionary the workbook lacks entirely.

    Existing sheets are never altered, even when the fetched rows disagree.
    """
    book = code_glosses.where(F.col("origin") == "book")
    web = code_glosses.where(F.col("origin") == "web")
    known = book.select("dict_name").distinct()
    added = web.join(known, "dict_name", "left_anti")
    cols = ["sheet_row", "dict_name", "code", "gloss", "origin"]
    return book.select(*cols).unionByName(added.select(*cols))


def hs_categories(hs_chapters: DataFrame, check_unique: bool = True) -> DataFrame:
    """Chapter table keyed by the two-digit chapter (``'7'`` -> ``'07'``).

    Raises ``ValueError`` when two rows share a padded chapter: joining such a
    table would multiply the CIF value of those lines.
    """
    hs = hs_chapters.select(
        F.substring(F.lpad(F.trim("chapter"), 2, "0"), 1, 2).alias("chapter"),
        "hs_description", "section")
    if check_unique:
        dup = hs.groupBy("chapter").count().where(F.col("count") > 1).limit(5).collect()
        if dup:
            raise ValueError(f"chapter table repeats chapters {[r['chapter'] for r in dup]}")
    return hs


def importer_registry(registry: DataFrame) -> DataFrame:
    """One current name per trimmed importer id.

    The row with the latest ``fecha_inicio_vig`` wins; among rows of that date
    the greatest name wins and a null name loses.  Names are kept as stored.
    """
    latest = F.max(F.struct("fecha_inicio_vig", "razon_social"))
    return (registry.select(F.trim("rut").alias("rut"), "razon_social", "fecha_inicio_vig")
            .groupBy("rut").agg(latest.alias("_w"))
            .select("rut", F.col("_w.razon_social").alias("razon_social"),
                    F.col("_w.fecha_inicio_vig").alias("fecha_inicio_vig")))


def place_coordinates(comuna_places: DataFrame, port_places: DataFrame) -> DataFrame:
    """Comuna and port coordinates in one table; unreadable latitudes/longitudes become null."""
    comunas = comuna_places.select(F.lit("comuna").alias("kind"), F.col("nombre").alias("name"),
                                   parse_plain_decimal(F.col("latitud")).alias("lat"),
                                   parse_plain_decimal(F.col("longitud")).alias("lon"))
    ports = port_places.select(F.lit("port").alias("kind"), F.col("puerto").alias("name"),
                               parse_plain_decimal(F.col("latitud")).alias("lat"),
                               parse_plain_decimal(F.col("longitud")).alias("lon"))
    return comunas.unionByName(ports)


def industry_labels(tariff_codes: DataFrame, headings: DataFrame, code_col: str = "ARANC_NAC") -> DataFrame:
    """Industry of each tariff code by its 4-digit heading, default label when unknown."""
    from tradeflow.operators.joins import small_side
    h = small_side(headings.select(F.col("heading").alias("_h"), "industry"))
    codes = tariff_codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    return (codes.withColumn("heading", F.substring(code_col, 1, 4))
            .join(h, F.col("heading") == F.col("_h"), "left")
            .select(code_col, "heading", F.coalesce("industry", F.lit(UNKNOWN_INDUSTRY)).alias("industry")))


def clean_field_names(cells: DataFrame, position_col: str = "position", name_col: str = "name") -> DataFrame:
    """Ordered field names of the declaration layout from raw spreadsheet cells.

    Empty cells are dropped; names are stripped and every inner blank removed.
    Output keeps the cell order and renumbers the kept names from 1.
    """
    name = F.regexp_replace(F.trim(F.col(name_col)), r"\s+", "")
    kept = cells.select(position_col, name.alias("field_name")).where(
        F.col("field_name").isNotNull() & (F.col("field_name") != ""))
    return kept.withColumn("field_index", F.row_number().over(Window.orderBy(position_col))) \
        .select("field_index", "field_name", F.col(position_col).alias("cell_position"))
