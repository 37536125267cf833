"""Economic activities -> tariff sections by character n-gram similarity, and its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.decode import with_chapter
from tradeflow.operators.joins import small_side
from tradeflow.operators.similarity import cosine_to_reference, fit_reference
from tradeflow.operators.topk import top_k_per_group

UNSPECIFIED = "Unspecified"
MIN_SCORE = 0.2
MIN_RATIO = 1.5


def section_documents(hs: DataFrame, keywords: DataFrame) -> DataFrame:
    """One text per section: its chapter descriptions in chapter order, then its keywords, joined by blanks."""
    per = hs.groupBy("section").agg(F.sort_array(F.collect_list(F.struct("chapter", "hs_description"))).alias("_d"))
    docs = per.select("section", F.array_join(F.transform("_d", lambda x: x["hs_description"]), " ").alias("descs"))
    kw = keywords.select(F.col("section").alias("_ks"), F.col("keywords"))
    return docs.join(small_side(kw), F.col("section") == F.col("_ks"), "left").select(
        "section", F.concat_ws(" ", "descs", "keywords").alias("text"))


def activity_section_mapping(activities: DataFrame, hs: DataFrame, keywords: DataFrame,
                             max_features: int = 5000) -> DataFrame:
    """Best-matching section of every distinct activity text.

    best = highest cosine (ties to the smaller section name); kept when it
    reaches 0.2, or when it beats the second best by a factor above 1.5
    (best / (second + 0.001)); otherwise 'Unspecified'.  Score rounded to 3.
    """
    docs = section_documents(hs, keywords)
    vocab, ref = fit_reference(docs, "section", "text", max_features)
    acts = activities.select(F.col("desc_actividad_economica").alias("activity")) \
        .where(F.col("activity").isNotNull()).distinct()
    scores = cosine_to_reference(acts, "activity", "activity", vocab, ref, "section") \
        .withColumn("score", F.round(F.col("score"), 9))
    ranked = scores.withColumn("_r", F.row_number().over(
        Window.partitionBy("activity").orderBy(F.desc("score"), F.asc("section")))).where(F.col("_r") <= 2)
    top = ranked.groupBy("activity").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("score", "section"))).alias("_best"),
        F.max(F.when(F.col("_r") == 2, F.col("score"))).alias("second"))
    first_section = docs.agg(F.min("section").alias("s"))
    out = acts.join(top, "activity", "left").select(
        "activity",
        F.coalesce(F.col("_best.score"), F.lit(0.0)).alias("best"),
        F.coalesce(F.col("_best.section"), first_section.scalar()).alias("best_section"),
        F.coalesce(F.col("second"), F.lit(0.0)).alias("second"))
    keep = (F.col("best") >= MIN_SCORE) | (F.col("best") / (F.col("second") + F.lit(0.001)) > MIN_RATIO)
    return out.select("activity", F.when(keep, F.col("best_section")).otherwise(F.lit(UNSPECIFIED)).alias("section"),
                      F.round(F.col("best"), 3).alias("score"))


def write_mapping(mapping: DataFrame, path: str) -> DataFrame:
    """Write the mapping as a Parquet table and return it read back."""
    mapping.write.mode("overwrite").parquet(path)
    return mapping.sparkSession.read.parquet(path)


def activity_match_stats(mapping: DataFrame, examples: int = 3) -> DataFrame:
    """Per section (incl. 'Unspecified'): activities, share of all, and the 3 best-scoring examples.

    The examples come from a salted top-k, so a section holding most
    activities is ranked in many tasks, never sorted in one.
    """
    counts = mapping.groupBy("section").agg(F.count("*").alias("activities"))
    total = mapping.agg(F.count("*").alias("n"))
    best = top_k_per_group(mapping.where(F.col("section") != UNSPECIFIED), ["section"],
                           [F.desc("score"), F.asc("activity")], examples, salt_by=["activity"])
    ex = best.groupBy("section").agg(F.sort_array(F.collect_list(F.struct("rank", "activity"))).alias("_e")) \
        .select("section", F.transform("_e", lambda x: x["activity"]).alias("examples"))
    return counts.join(ex, "section", "left").select(
        "section", "activities", (F.col("activities") / total.scalar()).alias("share"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"))


def importer_activity_check(decl: DataFrame, hs: DataFrame, activities: DataFrame, mapping: DataFrame) -> DataFrame:
    """Imports of every firm beside the tariff sections its declared activities belong to.

    ``activities`` has rut and desc_actividad_economica, ``mapping`` the section of each activity.  A firm
    may declare several activities, and several activities may share a section: sections are made distinct
    per firm before they meet the imports, so no value is counted twice.  Columns: firm_id, cif, cif_declared
    (the part in declared sections), main_section (largest, ties to the smaller name), main_declared.  Firms
    without imports of a known chapter, or without a declared section, are left out.
    """
    sections = mapping.where(F.col("section") != UNSPECIFIED).select("activity", "section")
    declared = (activities.join(sections, F.col("desc_actividad_economica") == F.col("activity"))
                .select(F.trim("rut").alias("firm_id"), "section").distinct().withColumn("declared", F.lit(True)))
    firm = F.split_part(F.regexp_replace("NUM_UNICO_IMPORTADOR", r"(?U)[\s.]", ""), F.lit("-"), F.lit(1))
    imports = (with_chapter(decl.where(F.col("CIF_ITEM").isNotNull()), hs, "inner")
               .groupBy(firm.alias("firm_id"), "section").agg(F.sum("CIF_ITEM").alias("cif")).where(F.col("firm_id") != ""))
    both = imports.join(declared.select("firm_id").distinct(), "firm_id", "left_semi").join(declared, ["firm_id", "section"], "left")
    is_declared = F.coalesce("declared", F.lit(False))
    main = F.min_by(F.struct("section", is_declared.alias("declared")), F.struct(-F.col("cif"), F.col("section")))
    return both.groupBy("firm_id").agg(
        F.sum("cif").alias("cif"), F.sum(F.when(is_declared, F.col("cif")).otherwise(0.0)).alias("cif_declared"), main.alias("_m")).select(
        "firm_id", "cif", "cif_declared", F.col("_m.section").alias("main_section"), F.col("_m.declared").alias("main_declared"))
