"""Join helpers: size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (dictionaries, chapters, places) hold hundreds to thousands of rows;
# anything beyond this many rows is joined without a broadcast hint.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, and does so on every call:
    the files behind a plan may have grown since the last one.  A larger table
    is returned unmarked: Spark plans a shuffle join, and AQE may still switch
    to a broadcast at runtime from the measured size.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
