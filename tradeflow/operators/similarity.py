"""Character n-gram TF-IDF and cosine similarity, as joins and aggregations.

Follows the usual definition of a character TF-IDF vectoriser:

* text: lower case, every run of white space made one blank (no trimming);
* grams: every substring of length ``n_min``..``n_max``, blanks included;
* vocabulary: the ``max_features`` grams with the largest total count over
  the *reference* documents (ties by gram), fitted on them only;
* weight: (1 + ln tf) · (ln((1 + N) / (1 + df)) + 1), N reference documents,
  df = reference documents holding the gram; each vector scaled to length 1.

Query documents (any number) are only transformed.  The reference side is
bounded by the vocabulary (N · max_features weights) and is broadcast; the
query side is exploded into grams, joined to the vocabulary and summed per
(query, reference) pair, so the work is distributed over the query texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.joins import small_side


def normalise_text(c):
    """Lower case with white space runs made one blank."""
    return F.lower(F.regexp_replace(c, r"(?U)\s+", " "))


def char_grams(df: DataFrame, id_col: str, text_col: str, n_min: int = 2, n_max: int = 5) -> DataFrame:
    """(id, gram, tf): counts of every character n-gram of each text."""
    t = f"`{text_col}`"
    arrays = [f"filter(transform(sequence(1, greatest(length({t}) - {n} + 1, 1)), i -> substring({t}, i, {n})), "
              f"g -> length(g) = {n})" for n in range(n_min, n_max + 1)]
    grams = df.select(F.col(id_col), F.explode(F.expr(f"concat({', '.join(arrays)})")).alias("gram"))
    return grams.groupBy(id_col, "gram").agg(F.count("*").alias("tf"))


def _weigh(tf: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    w = tf.join(idf, "gram").withColumn("w", (F.lit(1.0) + F.log(F.col("tf"))) * F.col("idf"))
    norm = w.groupBy(id_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return w.join(norm, id_col).select(id_col, "gram", (F.col("w") / F.col("_norm")).alias("w")) \
        .where(F.col("w").isNotNull())


def fit_reference(ref: DataFrame, id_col: str, text_col: str, max_features: int = 5000,
                  n_min: int = 2, n_max: int = 5) -> tuple[DataFrame, DataFrame]:
    """Vocabulary with idf, and the L2-normalised reference vectors (id, gram, w)."""
    docs = ref.select(F.col(id_col), normalise_text(F.col(text_col)).alias("_t"))
    tf = char_grams(docs, id_col, "_t", n_min, n_max)
    n_docs = ref.select(id_col).distinct().count()
    vocab = tf.groupBy("gram").agg(F.sum("tf").alias("total"), F.count("*").alias("df")) \
        .orderBy(F.desc("total"), F.asc("gram")).limit(max_features) \
        .select("gram", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))
    vocab = F.broadcast(vocab)  # at most max_features rows
    return vocab, _weigh(tf, vocab, id_col)


def cosine_to_reference(query: DataFrame, id_col: str, text_col: str, vocab: DataFrame,
                        ref_vectors: DataFrame, ref_id: str, n_min: int = 2, n_max: int = 5) -> DataFrame:
    """(query id, reference id, score) for every pair sharing at least one vocabulary gram."""
    docs = query.select(F.col(id_col), normalise_text(F.col(text_col)).alias("_t"))
    tf = char_grams(docs, id_col, "_t", n_min, n_max).join(vocab.select("gram"), "gram", "left_semi")
    qv = _weigh(tf, vocab, id_col)
    rv = small_side(ref_vectors.select(F.col(ref_id), "gram", F.col("w").alias("_rw")))
    return qv.join(rv, "gram").groupBy(id_col, ref_id).agg(F.sum(F.col("w") * F.col("_rw")).alias("score"))
