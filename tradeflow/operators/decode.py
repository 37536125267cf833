"""Decode code columns through the dictionaries, attach chapters and importer names.

Reports decode **after** aggregation: the join then touches one row per group
instead of one per declaration line, and the dictionary side is broadcast only
after its size has been checked (``joins.small_side``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.joins import small_side
from tradeflow.schema import DECODE_DICTIONARIES


def _entries(dictionary: DataFrame, dict_name: str, key: str, gloss: str) -> DataFrame:
    return small_side(dictionary.where(F.col("dict_name") == dict_name)
                      .select(F.col("code").alias(key), F.col("gloss").alias(gloss)))


def decode(df: DataFrame, column: str, dictionary: DataFrame, dict_name: str | None = None,
           out: str = "label", keep_code: bool = True, pad_to: int | None = None) -> DataFrame:
    """Add ``out`` = gloss of the trimmed value of ``column`` in ``dict_name``.

    keep_code: a value without entry, or whose entry has no gloss, keeps its trimmed code (else null).
    pad_to:    retry with the code left-padded with zeros to this width when the
               plain code has no entry and is shorter (comuna codes).
    A null code always gives null.  Rows are never added or dropped.
    """
    dict_name = dict_name or DECODE_DICTIONARIES[column]
    v = F.trim(F.col(column))
    k1, g1 = f"_k1_{out}", f"_g1_{out}"
    res = df.join(_entries(dictionary, dict_name, k1, g1), v == F.col(k1), "left")
    found = F.col(k1).isNotNull()
    label = F.col(g1)
    if pad_to:
        k2, g2 = f"_k2_{out}", f"_g2_{out}"
        padded = F.when(F.length(v) < pad_to, F.lpad(v, pad_to, "0"))
        res = res.join(_entries(dictionary, dict_name, k2, g2), padded == F.col(k2), "left")
        label = F.when(found, F.col(g1)).otherwise(F.col(g2))
        found = found | F.col(k2).isNotNull()
    if keep_code:
        label = F.coalesce(F.when(found, label), v)
    res = res.withColumn(out, label).withColumn(f"_found_{out}", found)
    drop = [c for c in res.columns if c.startswith(("_k1_", "_g1_", "_k2_", "_g2_")) and c.endswith(out)]
    return res.drop(*drop)


def decode_matched(df: DataFrame, out: str = "label") -> DataFrame:
    """Rename the hidden match flag left by ``decode`` to ``matched``."""
    return df.withColumnRenamed(f"_found_{out}", "matched")


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_found_")])


def decode_all(decl: DataFrame, dictionary: DataFrame, columns: dict[str, str] | None = None,
               keep_code: bool = True) -> DataFrame:
    """One row per (column, distinct non-null trimmed value): its label.

    All columns are handled in one scan: each line is unpivoted into
    (column, value) pairs and de-duplicated with a map-side partial
    aggregation, then joined once with the dictionary on (dictionary, code).
    """
    columns = columns or DECODE_DICTIONARIES
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dict_name"), F.trim(F.col(c)).alias("code"))
        for c, d in columns.items()]))
    values = (decl.select(pairs.alias("p")).select("p.*")
              .where(F.col("code").isNotNull()).distinct())
    d = small_side(dictionary.select(F.col("dict_name").alias("_d"), F.col("code").alias("_c"), "gloss"))
    joined = values.join(d, (F.col("dict_name") == F.col("_d")) & (F.col("code") == F.col("_c")), "left")
    label = F.when(F.col("_c").isNotNull(), F.col("gloss"))
    if keep_code:
        label = F.coalesce(label, F.col("code"))
    return joined.select("column_name", "code", label.alias("label"))


def with_chapter(df: DataFrame, hs: DataFrame, how: str = "left", code_col: str = "ARANC_NAC") -> DataFrame:
    """Attach chapter (first two characters of the tariff code), description and section."""
    h = small_side(hs.select(F.col("chapter").alias("_ch"), "hs_description", "section"))
    out = df.withColumn("chapter", F.substring(F.col(code_col), 1, 2))
    return out.join(h, F.col("chapter") == F.col("_ch"), how).drop("_ch")


def importer_names(ids: DataFrame, registry: DataFrame, id_col: str = "importer_id",
                   out: str = "name") -> DataFrame:
    """Attach the registry name of each id (the id itself when unknown or unnamed).

    The registry grows with the data, so it is joined without a broadcast hint;
    Spark shuffles both sides on the id, or AQE broadcasts at runtime when
    the measured side is small.
    """
    r = registry.select(F.col("rut").alias("_rut"), F.col("razon_social").alias("_rs"))
    return (ids.join(r, F.col(id_col) == F.col("_rut"), "left")
            .withColumn(out, F.coalesce(F.col("_rs"), F.col(id_col)))
            .withColumn("_matched", F.col("_rut").isNotNull())
            .drop("_rut", "_rs"))


def names_for_few(ids: DataFrame, registry_raw: DataFrame, k: int, id_col: str = "importer_id",
                  out: str = "name") -> DataFrame:
    """Registry names for a short list of at most ``k`` ids (a top-k result).

    The raw registry is first reduced to the rows of those ids with a broadcast
    semi-join (the id list is bounded by k), so the whole registry is neither
    de-duplicated nor shuffled for a handful of names.  The k input rows are
    kept once first (``keep_small``), so the upstream top-k is computed once.
    """
    from tradeflow.session import keep_small
    from tradeflow.sources.dims import importer_registry
    ids = keep_small(ids, k)  # k rows, used twice below: computed once
    wanted = F.broadcast(ids.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct())
    few = registry_raw.join(wanted, F.trim(F.col("rut")) == F.col("_id"), "left_semi")
    return importer_names(ids, importer_registry(few), id_col=id_col, out=out).drop("_matched")
