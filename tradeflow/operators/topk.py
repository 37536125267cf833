"""First rows of an order, over all or per group, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64
NULLS_LAST = 2 ** 48    # above every ``text_rank`` and every date as a day number
ENOUGH = 1_000_000      # rows that a single task may order
SPARE = 4               # a cut that leaves this many times the wanted rows is close enough
ACCURACY = 10_000       # of the quantile sketches that propose a cut


def text_rank(c: Column) -> Column:
    """A number that never falls as texts grow (their first six bytes); null comes last."""
    start = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(NULLS_LAST))


def cut_rows(df: DataFrame, k: int, ranks: list[Column], enough: int = ENOUGH) -> DataFrame:
    """Rows of ``df`` that hold the first ``k`` in the order of ``ranks``, and not many others.

    ``ranks`` are numbers that never fall along the wanted order.  A sketch proposes a cut in the first one and
    two counts tell what it leaves, until about ``k`` rows are left.  If a single number stands at the cut, as a
    date with very many lines would, the search goes on among its rows with the next rank.  Each pass
    returns one row.  Up to ``enough`` rows need no cut.
    """
    if df.limit(enough + 1).count() <= enough:
        return df
    sure, still, n = F.lit(False), F.lit(True), df.count()
    for rank in ranks:
        while n > SPARE * k:
            share = min(1.0, 2.0 * k / n + 1.0 / ACCURACY)
            cut = df.where(still).agg(F.percentile_approx(rank, share, ACCURACY)).first()[0]
            below, upto = df.where(still).agg(F.count_if(rank < cut), F.count_if(rank <= cut)).first()
            if upto < k:            # the sketch was off: the wanted rows end beyond the cut
                sure, still, k, n = sure | (still & (rank <= cut)), still & (rank > cut), k - upto, n - upto
            elif below >= k:
                still, n = still & (rank < cut), below
            else:
                sure, still, k, n = sure | (still & (rank < cut)), still & (rank == cut), k - below, upto - below
                break
    return df.where(sure | still)


def top_rows(df: DataFrame, order: list[Column], k: int, ranks: list[Column], enough: int = ENOUGH) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, for a ``k`` of thousands.

    A plain ordered limit sends up to k rows of every partition to one task.  Here a cut found from counts
    (see ``cut_rows``) holds nearly all others back.
    """
    return cut_rows(df, k, ranks, enough).orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_by: list[str], buckets: int = SALT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Stage 1 ranks inside (group, salt) sub-groups, the salt being a hash of
    ``salt_by`` columns, so a hot group is split over ``buckets`` tasks and
    each keeps at most k rows; stage 2 ranks the <= k·buckets survivors.
    ``order`` must be a total order (end it with a unique key) for a
    deterministic result.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets)))
    first = salted.withColumn("_r1", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))) \
        .where(F.col("_r1") <= k).drop("_r1", "_salt")
    return first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
        .where(F.col(rank_col) <= k)
