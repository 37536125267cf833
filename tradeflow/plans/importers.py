"""Importer reports: registry, names, matches, search, shares and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import normalise_rut, round_half_up
from tradeflow.operators.decode import importer_names as attach_names
from tradeflow.operators.decode import names_for_few
from tradeflow.plans.summary import share_by
from tradeflow.plans.sql import L_CTE, REGISTRY_SQL, WITH_DIMS

REGISTRY_LOAD_SQL = REGISTRY_SQL


def _ids(decl: DataFrame) -> DataFrame:
    return decl.select(F.trim("NUM_UNICO_IMPORTADOR").alias("importer_id")) \
        .where(F.col("importer_id").isNotNull()).distinct()


def importer_names(decl: DataFrame, registry: DataFrame) -> DataFrame:
    """Every distinct trimmed importer id with its registry name (else the id) and whether it is registered."""
    return attach_names(_ids(decl), registry).withColumnRenamed("_matched", "matched")


IMPORTER_NAMES_SQL = WITH_DIMS + """
SELECT i.importer_id, coalesce(R.razon_social, i.importer_id) AS name, R.rut IS NOT NULL AS matched
FROM (SELECT DISTINCT trim(NUM_UNICO_IMPORTADOR) AS importer_id FROM L WHERE NUM_UNICO_IMPORTADOR IS NOT NULL) i
LEFT JOIN R ON R.rut = i.importer_id"""


def matched_importers(decl: DataFrame, registry: DataFrame) -> DataFrame:
    """Importers of the lines found in the registry, with their names.

    Ids are compared exactly; only when no id matches at all are both sides
    compared after ``normalise_rut``.  The choice is a scalar subquery on the
    exact-match count, so both passes stay distributed and nothing is collected.
    """
    ids = _ids(decl)
    r = registry.select("rut", "razon_social")
    exact = ids.join(r, ids["importer_id"] == r["rut"], "inner").select("importer_id", "razon_social")
    n_exact = exact.agg(F.count("*").alias("n"))
    rn = r.select(normalise_rut(F.col("rut")).alias("_nrut"), "razon_social")
    loose = ids.join(rn, normalise_rut(F.col("importer_id")) == F.col("_nrut"), "inner") \
        .groupBy("importer_id").agg(F.max("razon_social").alias("razon_social"))
    return exact.unionByName(loose.where(n_exact.scalar() == 0))


MATCHED_IMPORTERS_SQL = WITH_DIMS + """, I AS (
  SELECT DISTINCT trim(NUM_UNICO_IMPORTADOR) AS importer_id FROM L WHERE NUM_UNICO_IMPORTADOR IS NOT NULL),
E AS (SELECT I.importer_id, R.razon_social FROM I JOIN R ON R.rut = I.importer_id)
SELECT * FROM E UNION ALL
SELECT I.importer_id, max(R.razon_social) FROM I
JOIN R ON translate(upper(trim(R.rut)), '.- ', '') = translate(upper(trim(I.importer_id)), '.- ', '')
WHERE (SELECT count(*) FROM E) = 0 GROUP BY 1"""


def matched_importer_count(decl: DataFrame, registry: DataFrame) -> DataFrame:
    """Number of distinct trimmed importer ids present in the registry."""
    return _ids(decl).join(registry.select(F.col("rut").alias("importer_id")), "importer_id", "left_semi") \
        .agg(F.count("*").alias("n"))


MATCHED_IMPORTER_COUNT_SQL = WITH_DIMS + """
SELECT count(*) AS n FROM (SELECT DISTINCT trim(NUM_UNICO_IMPORTADOR) AS i FROM L WHERE NUM_UNICO_IMPORTADOR IS NOT NULL) x
WHERE i IN (SELECT rut FROM R)"""


def registry_search(registry: DataFrame, term: str, limit: int = 50) -> DataFrame:
    """Autocomplete: up to ``limit`` registry entries whose id or name contains the term (literal, any case).

    A term shorter than two characters returns nothing.
    """
    t = (term or "").strip()
    r = registry.select("rut", "razon_social")
    if len(t) < 2:
        return r.where(F.lit(False))
    hit = F.lower(F.col("rut")).contains(t.lower()) | F.coalesce(
        F.lower(F.col("razon_social")).contains(t.lower()), F.lit(False))
    return r.where(hit).orderBy("rut").limit(limit)


REGISTRY_SEARCH_SQL = f"""WITH R AS ({REGISTRY_SQL})
SELECT rut, razon_social FROM R WHERE contains(lower(rut), '0012') OR contains(lower(razon_social), '0012')
ORDER BY rut COLLATE "C" LIMIT 50"""


GRAM = 3


def write_search_index(registry: DataFrame, path: str) -> None:
    """Write an index for ``indexed_search``: every entry under each three letters in a row of its id and name.

    The index is sorted by these letters, so a search reads the few row groups that hold them.
    """
    def grams(text) -> F.Column:        # the last one has two letters, for terms of two
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, GRAM))

    both = F.concat(grams(F.lower("rut")), F.coalesce(grams(F.lower("razon_social")), F.array().cast("array<string>")))
    (registry.select(F.explode(F.array_distinct(both)).alias("gram"), "rut", "razon_social")
     .repartitionByRange("gram", "rut").sortWithinPartitions("gram", "rut").write.parquet(path))


def indexed_search(spark, path: str, term: str, limit: int = 50) -> DataFrame:
    """The same entries as ``registry_search``, read from the index at ``path``."""
    t = (term or "").strip().lower()
    index = spark.read.parquet(path)
    start = F.col("gram") == t[:GRAM] if len(t) >= GRAM else F.col("gram").startswith(t)
    return registry_search(index.where(start).select("rut", "razon_social").distinct(), term, limit)


def share_by_importer(decl: DataFrame, registry_raw: DataFrame, top: int = 30) -> DataFrame:
    """Share of all CIF by trimmed importer id, top 30, percent to 2 decimals, with registry names."""
    s = share_by(decl, F.trim("NUM_UNICO_IMPORTADOR"), top).withColumnRenamed("key", "importer_id")
    s = s.withColumn("pct", round_half_up(F.lit(100.0) * F.col("cif") / F.col("total"), 2))
    return names_for_few(s, registry_raw, top).select("importer_id", "name", "cif", "pct")


SHARE_BY_IMPORTER_SQL = WITH_DIMS + """
SELECT g.importer_id, coalesce(R.razon_social, g.importer_id) AS name, g.cif,
  round(CAST(100 * g.cif / (SELECT sum(CIF_ITEM) FROM L WHERE CIF_ITEM IS NOT NULL) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct
FROM (SELECT trim(NUM_UNICO_IMPORTADOR) AS importer_id, sum(CIF_ITEM) AS cif FROM L WHERE CIF_ITEM IS NOT NULL
      GROUP BY 1 ORDER BY cif DESC, importer_id ASC NULLS LAST LIMIT 30) g LEFT JOIN R ON R.rut = g.importer_id"""


def importer_concentration(decl: DataFrame, registry_raw: DataFrame, top: int = 30, shown: int = 10) -> DataFrame:
    """Top importers with their share of all CIF and the running share (1 decimal).

    The running sum is a window over the ``top`` rows only, after the top-k.
    """
    s = share_by(decl, F.trim("NUM_UNICO_IMPORTADOR"), top).withColumnRenamed("key", "importer_id")
    order = Window.orderBy(F.desc("cif"), F.asc_nulls_last("importer_id"))
    s = s.withColumn("position", F.row_number().over(order)) \
        .withColumn("_cum", F.sum("cif").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .where(F.col("position") <= shown)
    s = s.withColumn("pct", round_half_up(F.lit(100.0) * F.col("cif") / F.col("total"), 1)) \
        .withColumn("cum_pct", round_half_up(F.lit(100.0) * F.col("_cum") / F.col("total"), 1))
    return names_for_few(s, registry_raw, shown).select(
        F.col("position").cast("int").alias("position"), "importer_id", "name", "cif", "pct", "cum_pct")


IMPORTER_CONCENTRATION_SQL = WITH_DIMS + """, G AS (
  SELECT trim(NUM_UNICO_IMPORTADOR) AS importer_id, sum(CIF_ITEM) AS cif FROM L WHERE CIF_ITEM IS NOT NULL
  GROUP BY 1 ORDER BY cif DESC, importer_id ASC NULLS LAST LIMIT 30),
P AS (SELECT *, row_number() OVER (ORDER BY cif DESC, importer_id ASC NULLS LAST) AS position,
  sum(cif) OVER (ORDER BY cif DESC, importer_id ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM G),
T AS (SELECT sum(CIF_ITEM) AS total FROM L WHERE CIF_ITEM IS NOT NULL)
SELECT CAST(position AS INTEGER) AS position, P.importer_id, coalesce(R.razon_social, P.importer_id) AS name, P.cif,
  round(CAST(100 * P.cif / T.total AS DECIMAL(38, 12)), 1)::DOUBLE AS pct,
  round(CAST(100 * P.cum / T.total AS DECIMAL(38, 12)), 1)::DOUBLE AS cum_pct
FROM P, T LEFT JOIN R ON R.rut = P.importer_id WHERE position <= 10"""


def normalised_ids(decl: DataFrame) -> DataFrame:
    """Every distinct importer id as stored with its normalised form (no dots, dashes, blanks; upper case)."""
    ids = decl.select("NUM_UNICO_IMPORTADOR").where(F.col("NUM_UNICO_IMPORTADOR").isNotNull()).distinct()
    return ids.select("NUM_UNICO_IMPORTADOR", normalise_rut(F.col("NUM_UNICO_IMPORTADOR")).alias("norm"))


NORMALISE_RUT_SQL = L_CTE + """
SELECT DISTINCT NUM_UNICO_IMPORTADOR, translate(upper(trim(NUM_UNICO_IMPORTADOR)), '.- ', '') AS norm
FROM L WHERE NUM_UNICO_IMPORTADOR IS NOT NULL"""
