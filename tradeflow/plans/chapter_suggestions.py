"""Tariff chapters suggested from product descriptions, to fill missing codes and to flag doubtful ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import product_text
from tradeflow.operators.decode import with_chapter
from tradeflow.operators.joins import small_side
from tradeflow.session import stage

# A beginning of two words decides only if so many known lines share it; one of a single word always does.
MIN_LINES = 5


def _words(text: str) -> F.Column:
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def _most_frequent(counts: DataFrame, key: str) -> DataFrame:
    """Chapter with the most lines per ``key`` (ties to the smaller chapter), and all lines of the key."""
    best = F.min_by("chapter", F.struct(-F.col("n"), F.col("chapter")))
    return counts.groupBy(key).agg(best.alias("best"), F.sum("n").alias("lines"))


def learn(known: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Learn from lines with producto and chapter (both known).

    Returns the chapter of each beginning of one or two words, the votes of single words for chapters, and
    the chapter of most lines.
    """
    w = known.select("chapter", _words("producto").alias("w"))
    begins = F.transform(F.sequence(F.lit(1), F.least(F.size("w"), F.lit(2))), lambda n: F.array_join(F.slice("w", 1, n), " "))
    begun = w.where(F.size("w") > 0).select("chapter", F.explode(begins).alias("begin")).groupBy("begin", "chapter").agg(F.count("*").alias("n"))
    beginnings = _most_frequent(begun, "begin").where(~F.contains("begin", F.lit(" ")) | (F.col("lines") >= MIN_LINES))

    counts = stage(w.select("chapter", F.explode(F.array_distinct("w")).alias("word")).groupBy("word", "chapter").agg(F.count("*").alias("n")), "word-chapters")
    totals = counts.groupBy("word").agg(F.sum("n").alias("lines"))
    share = F.col("n") / F.col("lines")
    # Words that stand for few chapters count more, and so do rare ones.
    votes = counts.join(totals, "word").select("word", "chapter", (share * share / F.log1p("lines")).alias("vote"))
    usual = known.groupBy("chapter").count().orderBy(F.desc("count"), "chapter").first()
    return stage(beginnings, "beginnings"), votes, usual["chapter"] if usual else None


def suggest(texts: DataFrame, model: tuple[DataFrame, DataFrame, str]) -> DataFrame:
    """producto and suggested chapter for distinct texts.

    Descriptions name the product first, so the longest known beginning of a text decides.  A text that
    begins with an unknown word goes by the votes of all its words, and one without a known word gets the
    chapter of most lines.
    """
    beginnings, votes, usual = model
    known = small_side(beginnings.select("begin", "best"))
    w = texts.select("producto", _words("producto").alias("w"))
    found = stage(w.join(known.toDF("_b2", "two"), F.array_join(F.slice("w", 1, 2), " ") == F.col("_b2"), "left")
                  .join(known.toDF("_b1", "one"), F.get("w", F.lit(0)) == F.col("_b1"), "left")
                  .select("producto", "w", F.coalesce("two", "one").alias("suggested")), "suggestions")
    unknown = found.where("suggested is null")
    voted = (unknown.select("producto", F.explode(F.array_distinct("w")).alias("word")).join(votes, "word")
             .groupBy("producto", "chapter").agg(F.round(F.sum("vote"), 9).alias("votes"))
             .groupBy("producto").agg(F.min_by("chapter", F.struct(-F.col("votes"), F.col("chapter"))).alias("suggested")))
    rest = unknown.select("producto").join(voted, "producto", "left").select("producto", F.coalesce("suggested", F.lit(usual)).alias("suggested"))
    return found.where("suggested is not null").select("producto", "suggested").unionByName(rest)


def chapter_suggestions(decl: DataFrame, hs: DataFrame, since: dt.date) -> DataFrame:
    """A suggested chapter for every line dated ``since`` or later, learned from the earlier lines.

    Columns: NUMENCRIPTADO, ARANC_NAC, producto, suggested, differs (null where the line's own chapter is
    unknown).  Only the description is looked at, and lines with equal descriptions get equal chapters.
    Without any earlier line of a known chapter there is nothing to suggest from: the chapter is null.
    """
    lines = with_chapter(decl.withColumn("producto", product_text()), hs, "left").select(
        "NUMENCRIPTADO", "ARANC_NAC", "producto", "fecha", F.when(F.col("section").isNotNull(), F.col("chapter")).alias("chapter"))
    model = learn(lines.where((F.col("fecha") < F.lit(since)) & F.col("chapter").isNotNull()))
    newer = lines.where(F.col("fecha") >= F.lit(since))
    suggested = suggest(newer.select("producto").distinct(), model)
    return newer.join(suggested, "producto").select(
        "NUMENCRIPTADO", "ARANC_NAC", "producto", "suggested", (F.col("suggested") != F.col("chapter")).alias("differs"))
