"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of every document is joined to the places
where the pair stands in a license template.  A copy of a template piles its
votes on one diagonal (document position minus template position); an edited
copy spreads them over neighbouring diagonals, which are taken together.  The
span that they point to is then aligned with the notice word by word, and only
spans with few enough differences count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.frames import read_table
from tradeflow.session import stage

# Phrases counted place by place, and the labels they give.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Telling words of common license notices; a document that holds a copy of one gets its label.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the creative commons attribution": "cc-by",
    "licensed under the creative commons attribution sharealike": "cc-by-sa",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "distributed under the boost software license version 1 0": "bsl-1.0",
    "made available under the terms of the eclipse public license": "epl",
    "permission is granted to anyone to use this software for any purpose including commercial applications": "zlib",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPREAD = 5           # diagonals on either side whose votes may belong to one edited copy
MIN_VOTES = 0.5      # share of a notice's voting pairs from which on the span is aligned
MIN_SHARE = 0.8      # share of a notice's words that the aligned span must have right
SHORT = 3            # pairs of two words of up to so many letters stand everywhere and do not vote for notices


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, letters in lower case.

    Only the ends of a split can be empty, so they are cut off instead of filtering every word.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, -1)
    head = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
    tail = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.slice(parts, head + 1, F.greatest(F.size(parts) - head - tail, F.lit(0)))


def _templates(spark: SparkSession) -> DataFrame:
    rows = []
    for base, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            w = text.split()
            voting = [i for i in range(len(w) - 1) if base or max(len(w[i]), len(w[i + 1])) > SHORT]
            rows += [(base, text, label, len(voting), i, w[i], w[i + 1]) for i in voting]
    schema = "base boolean, template string, label string, pairs int, place int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("gram", F.xxhash64("first", "second"))


def _diagonals(docs: DataFrame) -> DataFrame:
    """The template places that voted for each diagonal of each row of ``docs``; every row has at least one line."""
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("w"))
    pairs = words.select("doc_id", "row", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("w").alias("first"), F.slice("w", 2, 2 ** 31 - 1).alias("second"))).alias("pos", "pair"))
    pairs = pairs.select("doc_id", "row", "n_words", "pos", F.col("pair.first").alias("a"),
                         F.col("pair.second").alias("b"), F.xxhash64("pair.first", "pair.second").alias("h"))
    t = F.broadcast(_templates(docs.sparkSession))          # a few hundred rows by definition
    votes = (pairs.join(t, (F.col("h") == t.gram) & (F.col("a") == t["first"]) & (F.col("b") == t["second"]), "left")
             .where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0)))  # one row stays for every document
    return (votes.groupBy("row", "doc_id", "n_words", "base", "template", "label", "pairs",
                          (F.col("pos") - F.col("place")).cast("long").alias("diagonal"))
            .agg(F.collect_set("place").alias("places")))


def align(notice: list[str], words: list[str]) -> tuple[int, int, int]:
    """Fewest word edits between ``notice`` and any run of ``words``, with the run's start and end."""
    row = [(0, j) for j in range(len(words) + 1)]
    for i, expected in enumerate(notice, 1):
        new = [(i, 0)]
        for j, word in enumerate(words, 1):
            (across, a), (down, b), (right, c) = row[j - 1], row[j], new[-1]
            new.append(min((across + (word != expected), a), (down + 1, b), (right + 1, c)))
        row = new
    return min((edits, start, end) for end, (edits, start) in enumerate(row))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align every span that has enough votes; a copy that several diagonals point to counts once."""
    for batch in batches:
        out = []
        for row, words, marks in zip(*(batch.column(c) for c in ("row", "w", "marks"))):
            end_of: dict[str, int] = {}
            for mark in sorted(marks.as_py(), key=lambda m: (m["diagonal"], m["template"])):
                template, notice = mark["template"], mark["template"].split()
                begin = max(0, mark["diagonal"] - SPREAD, end_of.get(template, 0))
                window = words.values[begin:max(begin, mark["diagonal"] + len(notice) + SPREAD)].to_pylist()
                edits, first, last = align(notice, window)
                share = 1 - edits / len(notice)
                if share >= MIN_SHARE:
                    end_of[template] = begin + last
                    out.append((row.as_py(), mark["label"], begin + first, begin + last, share))
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()])], names=["row", "label", "first", "last", "share"])


def _spans(docs: DataFrame, diagonals: DataFrame) -> DataFrame:
    """row, base, label, first, last (word indexes, end exclusive) and share of every phrase and verified notice."""
    phrases = diagonals.where(F.col("base") & (F.size("places") == F.col("pairs"))).select(
        "row", "base", "label", F.col("diagonal").alias("first"),
        (F.col("diagonal") + F.col("pairs") + 1).alias("last"), F.lit(1.0).alias("share"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-SPREAD, SPREAD)
    marks = (diagonals.where(~F.col("base")).withColumn("near", F.collect_list("places").over(near))
             .where(F.size(F.array_distinct(F.flatten("near"))) >= MIN_VOTES * F.col("pairs"))
             .groupBy("row").agg(F.collect_list(F.struct("template", "label", "diagonal")).alias("marks")))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "text")
    notices = (texts.join(marks, "row").select("row", words_of(F.col("text")).alias("w"), "marks")
               .mapInArrow(_verify, "row long, label string, first long, last long, share double"))
    return phrases.unionByName(notices.withColumn("base", F.lit(False)))


def license_spans(docs: DataFrame) -> DataFrame:
    """doc_id, label, first, last and share for every place of a phrase and every copy of a notice.

    first and last are word indexes, the end exclusive; share is the share of the template's words that
    the span has right.  The rules for odd rows are those of ``find_licenses``.
    """
    diagonals = stage(_diagonals(docs), "license-votes")
    ids = docs.select("doc_id", F.monotonically_increasing_id().alias("row"))
    return ids.join(_spans(docs, diagonals), "row").select("doc_id", "label", "first", "last", "share")


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the license marks of its whole text.

    n_base counts the places of all PHRASES, first_word and last_word are the smallest and largest
    word index where one starts (null without any), base_labels and labels are distinct, sorted and
    comma-joined, score is the best share of a template that a span has right.  A null text is empty;
    repeated rows each give a row; texts of any length are searched in full; an empty table gives an
    empty result; further columns are ignored.  ``docs`` is read twice and must give its rows in the
    same order each time, as a stored table does.
    """
    diagonals = stage(_diagonals(docs), "license-votes")
    every = diagonals.select("row", "doc_id", "n_words", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("base", "boolean"), ("label", "string"), ("first", "long"), ("share", "double"))])
    spans = _spans(docs, diagonals).select("row", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                                           F.lit(None).cast("long").alias("n_words"), "base", "label", "first", "share")
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    return every.unionByName(spans).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first"))).alias("last_word"),
        join(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        join(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License marks of all documents of a folder."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
