"""From raw documents to token ids: filter, deduplicate, decontaminate, anonymise, encode.

Every stage takes (spark, docs, folder), works on all rows its predecessor
kept, and is written as a Parquet table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm import bpe, decontamination, near_duplicates, privacy, toxicity
from tradeflow.llm.frames import prepare, read_table
from tradeflow.session import stage

SIMILARITY = 80          # percent of shared shingles from which documents are near duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.remove_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.remove_near_duplicates(docs, SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    prepare(spark)
    return privacy.remove_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them."""
    prepare(spark)
    definition = bpe.read_definition()
    return bpe.encode_texts(docs, definition, ["doc_id"], new="n_tokens long, ids array<int>, decoded string",
                            function=lambda ids, pieces: (len(ids), ids, bpe.decoded(ids, pieces))).select(
        "doc.doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
