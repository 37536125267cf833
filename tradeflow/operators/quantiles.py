"""Exact quantiles and equal-width histograms that scale to skewed groups.

Spark's exact ``percentile`` buffers every distinct value of a group in one
task, and a window sort puts a whole group in one task too: neither survives a
group holding a third of all rows.  ``exact_quantiles`` instead brackets each
requested rank with the mergeable ``percentile_approx`` sketch and then ranks
only a sliver of the rows, in three passes over the data:

1. per group: n, min, max and sketch values slightly below and above each q
   (a bracket of about 6·n/accuracy rows around the wanted rank);
2. per group and q: how many values lie below the bracket, and how many fall
   in each of ``SUB_BUCKETS`` equal-width slices of it (large groups only; a
   small group's bracket is one slice) -- a plain partial aggregation.  The counts prove the bracket holds the wanted ranks (a
   bracket that fails, only possible for groups smaller than ``accuracy``,
   widens to the whole group) and name the slice(s) holding ranks k0 and k1;
3. rows of those slices are first counted per distinct value (ties collapse
   map-side), and only the distinct values are ranked with a running sum;
   the two ranks around (n - 1)·q are interpolated linearly.

The result is exact (same definition as ``percentile``/``quantile_cont``)
while no task ever holds more than one slice of one group's bracket, about
6·n/(accuracy·SUB_BUCKETS) distinct values, and far fewer when values repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
SUB_BUCKETS = 1024


def _slice(x, lo, hi, cut) -> F.Column:
    """Slice index 0..SUB_BUCKETS-1 of ``x`` inside [lo, hi]; 0 when the bracket is one value or not ``cut``."""
    s = F.lit(SUB_BUCKETS)
    raw = F.floor((x - lo) / (hi - lo) * s).cast("int")
    return F.when(~cut | (hi == lo), F.lit(0)).otherwise(F.least(s - 1, raw))


def exact_quantiles(df: DataFrame, value: str, qs: list[float], keys: list[str] | None = None,
                    names: list[str] | None = None, accuracy: int = DEFAULT_ACCURACY,
                    max_groups: int | None = None, with_stats: bool = False,
                    slice_min_rows: int | None = None) -> DataFrame:
    """One row per group of ``keys`` (one row overall when empty) with column ``names[i]`` = q_i quantile.

    Quantiles use linear interpolation at the 0-based position (n - 1)·q of the
    n sorted non-null values.  Groups without values are absent.

    The per-group statistics (one row per group) are broadcast back to the rows
    when their count is proven small: always without ``keys``, or when the
    caller passes ``max_groups`` (e.g. the groups are a top-k).  Otherwise they
    are joined on the keys without a hint; AQE then broadcasts them at runtime
    or splits a skewed group's partition.

    ``with_stats`` adds the group's ``n``, ``min`` and ``max`` (already computed
    in the first pass), saving callers a separate aggregation.

    Only groups of at least ``slice_min_rows`` rows have their brackets cut
    into slices (default: where a bracket holds about ``SUB_BUCKETS`` rows or
    more); a smaller group's bracket is one slice, so many small groups add a
    few count rows each, not ``SUB_BUCKETS``.
    """
    keys = list(keys or [])
    names = names or [f"q{i}" for i in range(len(qs))]
    gkeys = keys or ["_all"]
    nq = len(qs)
    data = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_x")) \
        .where(F.col("_x").isNotNull())
    if not keys:
        data = data.withColumn("_all", F.lit(0))
    eps = 1.0 / accuracy
    lo_p = [max(0.0, q - 3 * eps) for q in qs]
    hi_p = [min(1.0, q + 3 * eps) for q in qs]

    def bounded(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if (not keys or max_groups) else d

    # Pass 1: size, range and a sketch bracket around each wanted rank.
    stats = data.groupBy(*gkeys).agg(
        F.count("_x").alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"),
        F.percentile_approx("_x", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_x", hi_p, accuracy).alias("_hi"))
    stats = stats.select(*gkeys, "_n", "_min", "_max", *[
        c for i in range(nq) for c in (F.col("_lo")[i].alias(f"_l{i}"), F.col("_hi")[i].alias(f"_h{i}"))])

    # Pass 2: per group and q, rows below the bracket (slice -1), in each slice, above it (slice SUB_BUCKETS).
    # The bracket and the wanted ranks k0 <= k1 ride along, constant per (group, q).
    x = F.col("_x")
    pos = lambda i: (F.col("_n") - 1) * F.lit(float(qs[i]))
    min_rows = slice_min_rows if slice_min_rows is not None else accuracy * SUB_BUCKETS // 6
    cut = F.col("_n") >= F.lit(min_rows)
    sliced = data.join(bounded(stats), gkeys).select(*gkeys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"),
                 F.when(x < F.col(f"_l{i}"), F.lit(-1))
                  .when(x > F.col(f"_h{i}"), F.lit(SUB_BUCKETS))
                  .otherwise(_slice(x, F.col(f"_l{i}"), F.col(f"_h{i}"), cut)).alias("j"),
                 F.col(f"_l{i}").alias("L"), F.col(f"_h{i}").alias("H"), cut.alias("cut"),
                 F.floor(pos(i)).cast("long").alias("k0"), F.ceil(pos(i)).cast("long").alias("k1"),
                 (pos(i) - F.floor(pos(i))).alias("frac"))
        for i in range(nq)])).alias("_s")).select(*gkeys, "_s.*")
    counts = sliced.groupBy(*gkeys, "qi", "j").agg(
        F.count("*").alias("_c"), *[F.first(c).alias(c) for c in ("L", "H", "cut", "k0", "k1", "frac")])

    # Running counts over at most SUB_BUCKETS + 2 slice rows per (group, q): which slice holds k0 and k1.
    # One exchange on the group keys serves the window and the per-group result below.
    w_slices = Window.partitionBy(*gkeys, "qi").orderBy("j").rowsBetween(Window.unboundedPreceding, -1)
    run = counts.repartition(*gkeys).withColumn("_before", F.coalesce(F.sum("_c").over(w_slices), F.lit(0)))
    holds = lambda k: (F.col("j").between(0, SUB_BUCKETS - 1) & (F.col("_before") <= F.col(k))
                       & (F.col(k) < F.col("_before") + F.col("_c")))
    chosen = run.groupBy(*gkeys, "qi").agg(
        F.first("L").alias("L"), F.first("H").alias("H"), F.first("cut").alias("cut"), F.first("k0").alias("k0"),
        F.first("k1").alias("k1"), F.first("frac").alias("frac"),
        F.min(F.when(holds("k0"), F.col("j"))).alias("_j0"),
        F.min(F.when(holds("k1"), F.col("j"))).alias("_j1"),
        F.min(F.when(holds("k0"), F.col("_before"))).alias("_b0"))
    # A bracket that misses k0 or k1 widens to the whole group (slice range -1..SUB_BUCKETS, no rows before).
    ok = F.col("_j0").isNotNull() & F.col("_j1").isNotNull()
    chosen = chosen.select(
        *gkeys, "qi", "L", "H", "cut", "k0", "k1", "frac",
        F.when(ok, F.col("_j0")).otherwise(F.lit(-1)).alias("jlo"),
        F.when(ok, F.col("_j1")).otherwise(F.lit(SUB_BUCKETS)).alias("jhi"),
        F.when(ok, F.col("_b0")).otherwise(F.lit(0)).cast("long").alias("base"))
    wide = chosen.groupBy(*gkeys).agg(*[
        F.max(F.when(F.col("qi") == i, F.struct("L", "H", "cut", "jlo", "jhi", "base", "k0", "k1", "frac")))
        .alias(f"_p{i}") for i in range(nq)])

    # Pass 3: rows of the chosen slices, counted per distinct value, then ranked by a running sum.
    def slice_of(i: int) -> F.Column:
        p = f"_p{i}"
        return F.when(x < F.col(f"{p}.L"), F.lit(-1)).when(x > F.col(f"{p}.H"), F.lit(SUB_BUCKETS)) \
            .otherwise(_slice(x, F.col(f"{p}.L"), F.col(f"{p}.H"), F.col(f"{p}.cut")))

    inside = data.join(bounded(wide), gkeys).select(*gkeys, "_x", F.explode(F.array(*[
        F.when(slice_of(i).between(F.col(f"_p{i}.jlo"), F.col(f"_p{i}.jhi")),
               F.struct(F.lit(i).alias("qi"), F.col(f"_p{i}.base").alias("base"), F.col(f"_p{i}.k0").alias("k0"),
                        F.col(f"_p{i}.k1").alias("k1"), F.col(f"_p{i}.frac").alias("frac")))
        for i in range(nq)])).alias("_b")).where(F.col("_b").isNotNull())
    distinct_vals = inside.groupBy(*gkeys, F.col("_b.qi").alias("qi"), "_x").agg(
        F.count("*").alias("_c"), F.first("_b.base").alias("base"), F.first("_b.k0").alias("k0"),
        F.first("_b.k1").alias("k1"), F.first("_b.frac").alias("frac"))
    w_vals = Window.partitionBy(*gkeys, "qi").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct_vals.repartition(*gkeys).withColumn("_r", F.col("base") + F.coalesce(F.sum("_c").over(w_vals), F.lit(0)))
    at = lambda k: (F.col("_r") <= F.col(k)) & (F.col(k) < F.col("_r") + F.col("_c"))
    per = ranked.where(at("k0") | at("k1")).groupBy(*gkeys, "qi").agg(
        F.max(F.when(at("k0"), F.col("_x"))).alias("_v0"),
        F.max(F.when(at("k1"), F.col("_x"))).alias("_v1"),
        F.first("frac").alias("_frac"))
    per = per.withColumn("_q", F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac"))
    out = per.groupBy(*gkeys).agg(*[
        F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(names[i]) for i in range(nq)])
    if with_stats:
        out = out.join(bounded(stats.select(*gkeys, F.col("_n").alias("n"), F.col("_min").alias("min"),
                                            F.col("_max").alias("max"))), gkeys)
    return out.drop("_all") if not keys else out


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50, times: str | None = None) -> DataFrame:
    """One row per non-empty bin of ``bins`` equal-width bins spanning [min, max] of ``value``.

    A value x falls in bin ``min(bins, 1 + floor((x - lo) / w))``; all values
    are in bin 1 when the span is zero.  ``times`` names a column that says how
    often each value occurs (default: once).  Columns: bin, bin_lo, bin_hi, n.
    """
    x = F.col(value)
    vals = df.select(x.cast("double").alias("_x"), (F.col(times) if times else F.lit(1)).cast("long").alias("_n")).where(F.col("_x").isNotNull())
    # The span is one aggregate row; its two numbers enter the bin expression as literals.
    span = vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    if span is None or span["lo"] is None:
        return vals.select(F.lit(1).alias("bin"), F.lit(0.0).alias("bin_lo"), F.lit(0.0).alias("bin_hi"),
                           F.lit(0).cast("long").alias("n")).where(F.lit(False))
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    w = (hi - lo) / F.lit(bins)
    b = F.lit(1) if span["lo"] == span["hi"] else (
        F.least(F.lit(bins), (F.lit(1) + F.floor((F.col("_x") - lo) / w)).cast("int")))
    counted = vals.select(b.cast("int").alias("bin"), "_n").groupBy("bin").agg(F.sum("_n").alias("n"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
        (lo + F.col("bin") * w).alias("bin_hi"),
        "n")
