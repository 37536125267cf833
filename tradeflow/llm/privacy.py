"""Personal data in documents, and the terms that give it away.

Addresses and numbers are found by pattern.  A name or nickname has no
pattern, but the corpus shows it: a term that stands next to one protected
value again and again, and hardly anywhere else, identifies that value.  The
share of a value's identity (in bits) that a term reveals is estimated from
how many texts hold the term and how many hold both; terms beyond a threshold
are treated as personal data too.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import read_table
from tradeflow.operators.joins import small_side
from tradeflow.session import stage

# A match can only begin where a run of its first characters begins, or where the last match ended
# (\G); saying so, with possessive repeats, keeps the search linear on long unbroken texts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9]){12,}+",        # shorter numbers are no cards, and texts may be full of them
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
TERM = "term"
NEAR = 40            # characters before and after a value in which terms are looked for; one more shows a word cut there
BLOCK = 256          # matches whose places are put together at a time
WORD = r"\p{L}{3,}+"


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as giving a protected value away."""

    min_texts: int = 3          # different texts that hold both
    min_share: float = 0.9      # share of the value's identity, in bits, that the term reveals


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, hits: Column, pattern: str | Column) -> Column:
    """Turn the matches of a pattern into (start, end, value, before, after), in code points.

    Splitting by the same pattern gives the text between the matches, hence their places.  Places are added up
    in blocks: an array grows by copying, so one for all matches of a long text would take the square of
    their number.
    """
    gaps = F.split(text, pattern, -1)
    items = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("value"),
                         F.slice(gaps, 2, F.size(hits)).alias("next"))
    kind = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"
    zero = F.lit(0).cast("long")

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                       F.right(x["gap"], F.lit(NEAR + 1)).alias("before"), F.left(x["next"], F.lit(NEAR + 1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))

    def begin(blocks: Column) -> Column:
        """Each block with the place where it begins."""
        length = lambda b: F.aggregate(b, zero, lambda n, x: n + F.length(x["gap"]) + F.length(x["value"]))
        grow = lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts"))
        none = F.struct(zero.alias("at"), F.array().cast("array<bigint>").alias("starts"))
        return F.arrays_zip(blocks.alias("block"), F.aggregate(F.transform(blocks, length), none, grow, lambda acc: acc["starts"]).alias("at"))

    def placed(b: Column) -> Column:
        return F.aggregate(b["block"], F.struct(b["at"].alias("at"), F.array().cast(kind).alias("found")), add, lambda acc: acc["found"])

    numbers = F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / BLOCK).cast("int"))
    blocks = _let(items, lambda all_: F.transform(numbers, lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK))))
    return F.when(F.size(hits) > 0, F.flatten(F.transform(_let(blocks, begin), placed))).otherwise(F.array().cast(kind))


def mark(docs: DataFrame) -> DataFrame:
    """Stage ``docs`` with the personal data of every text.

    Columns: doc (the row as it was), row (a number), email, ip, card, phone (the valid matches).
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    may = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.contains("."), "card": F.lit(True)}
    for kind, pattern in PATTERNS.items():
        out = out.withColumn(f"{kind}_hits", F.when(may[kind], F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                             .otherwise(F.array().cast("array<string>")))
    valid = lambda kind: lambda x: _valid(kind, x["value"])
    found = [F.filter(_matches(text, F.col(f"{k}_hits"), p), valid(k)).alias(k) for k, p in PATTERNS.items()]
    return stage(out.select("doc", F.monotonically_increasing_id().alias("row"), *found), "privacy")


def revealing_terms(marked: DataFrame, rule: Disclosure) -> DataFrame:
    """Every place of a revealing term, beside its value or anywhere else: row, start, end.

    Counts are of different texts, so copies of one text are no evidence.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    named = lambda kind: lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("at"))
    values = marked.where(" or ".join(f"size({k}) > 0" for k in PATTERNS)).select(
        "row", F.xxhash64(text).alias("text_key"),
        F.explode(F.concat(*[F.transform(F.col(k), named(k)) for k in PATTERNS])).alias("v"))
    # ``cut`` is where a word may have been cut by the window: its first or last place, if the text goes on there.
    before, after = F.col("v.at.before"), F.col("v.at.after")
    sides = F.array(F.struct(before.alias("text"), (F.col("v.at.start") - F.length(before)).alias("from"), F.when(F.length(before) > NEAR, 0).alias("cut")),
                    F.struct(after.alias("text"), F.col("v.at.end").alias("from"), F.when(F.length(after) > NEAR, NEAR + 1).alias("cut")))
    near = values.select("row", "text_key", F.concat_ws(":", "v.kind", "v.at.value").alias("value"), F.explode(sides).alias("side"))
    words = near.select("row", "text_key", "value", F.col("side.from").alias("from"), F.col("side.cut").alias("cut"), F.explode(
        _matches(F.col("side.text"), F.regexp_extract_all("side.text", F.lit(WORD), F.lit(0)), WORD)).alias("w"))
    words = words.where("cut is null or (w.start <> cut and w.end <> cut)")
    words = stage(words.select("row", "text_key", "value", F.lower("w.value").alias("term"),
                               (F.col("from") + F.col("w.start")).alias("start"), (F.col("from") + F.col("w.end")).alias("end")),
                  "privacy-terms")
    both = (words.select("value", "term", "text_key").distinct().groupBy("value", "term").agg(F.count("*").alias("n_both"))
            .where(F.col("n_both") >= rule.min_texts))
    both = stage(both, "privacy-pairs")
    if both.isEmpty():
        return words.select("row", "start", "end").limit(0)
    # How many different texts hold each word, and each value: copies of a text are left to the first of them.
    first = marked.groupBy(F.xxhash64(text).alias("text_key")).agg(F.min("row").alias("row")).select("row")
    words_once = F.array_join(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), " ")       # shorter than the text on its way to the join
    everywhere = (marked.select("row", words_once.alias("words")).join(first, "row", "left_semi")
                  .select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    of_value = words.select("value", "text_key").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    total = marked.agg(F.count("*").alias("n_all"))
    identity = F.log2(F.col("n_all") / F.col("n_value"))
    revealed = 1 + F.log2(F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0))) / F.greatest(identity, F.lit(1.0))
    telling = stage(both.join(everywhere, "term").join(of_value, "value").crossJoin(F.broadcast(total))   # one row
                    .where(revealed >= rule.min_share).select("term").distinct(), "privacy-telling")
    # The terms as each text writes them make the pattern that finds them in it.
    forms = (marked.select("row", F.explode(F.array_distinct(F.split(text, r"[^\p{L}]+"))).alias("form"))
             .withColumn("term", F.lower("form")).join(small_side(telling), "term")
             .groupBy("row").agg(F.array_join(F.collect_set("form"), "|").alias("forms")))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), "forms", F.lit(r")(?!\p{L})"))
    places = marked.select("row", "doc").join(forms, "row").select(
        "row", F.explode(_matches(text, F.regexp_extract_all(text, pattern, F.lit(0)), pattern)).alias("at"))
    return stage(places.select("row", "at.start", "at.end"), "privacy-places")


def _with_terms(marked: DataFrame, rule: Disclosure) -> DataFrame:
    terms = revealing_terms(marked, rule).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(TERM))
    values = F.concat(*[F.transform(F.col(k), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))) for k in PATTERNS])
    outside = lambda t: ~F.exists(values, lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"]))
    return marked.join(small_side(terms), "row", "left").withColumn(        # a term within a value is hidden with it
        TERM, F.coalesce(F.filter(TERM, outside), F.array().cast("array<struct<start:bigint,end:bigint>>")))


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts and places of the personal data in it.

    Places are written kind:start:end (code points, end exclusive) and comma-joined, by kind (email,
    ip, card, phone), then by start; ``spans`` adds the revealing terms at the end.  Null texts are empty.
    """
    places = lambda k: F.transform(F.col(k), lambda x: F.concat_ws(":", F.lit(k), x["start"], x["end"]))
    base = F.concat(*[places(k) for k in PATTERNS])
    return _with_terms(mark(docs.select("doc_id", "text")), rule).select(
        "doc.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, places(TERM)), ",").alias("spans"))


def remove_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with every place of personal data in ``text`` replaced by its kind, such as [EMAIL].

    Overlapping places become one.  Rows without any keep their text, null texts stay null.
    """
    text = F.col("doc.text")
    tagged = lambda kind: lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("tag"))
    every = F.array_sort(F.concat(*[F.transform(F.col(k), tagged(k)) for k in [*PATTERNS, TERM]]))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(acc: Column, x: Column) -> Column:
        kept = F.substring(text, (acc["at"] + 1).cast("int"), (x["start"] - acc["at"]).cast("int"))
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= acc["at"], F.concat(acc["out"], F.array(kept, x["tag"]))).otherwise(acc["out"]).alias("out"))

    clean = F.aggregate(F.col("every"), zero, cut, lambda acc: F.array_join(
        F.concat(acc["out"], F.array(F.substring(text, (acc["at"] + 1).cast("int"), F.lit(2 ** 31 - 1)))), ""))
    marked = _with_terms(mark(docs), rule).select("doc", every.alias("every"))
    return marked.select(*[(F.when(F.size("every") > 0, clean).otherwise(text) if c == "text" else F.col("doc")[c]).alias(c)
                           for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return find_personal_data(read_table(spark, folder, "documents"))
