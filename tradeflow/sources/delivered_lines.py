"""Delivered lines kept as text: one row per line of a monthly file, all 85 fields in one column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import null_if_token
from tradeflow.schema import LAYOUT, PRODUCT_COLUMNS
from tradeflow.sources.text_files import CSV_OPTIONS

# An unquoted ';' can only come from free text, and this is the first free text of a line.
FIRST_TEXT = LAYOUT.index(PRODUCT_COLUMNS[0])
QUOTED_FIELD = r'(^|;)"(?:[^"]++|"")*+"'


def split_lines(delivered: DataFrame, line: str = "line") -> DataFrame:
    """The columns of ``delivered`` but for ``line``, and the fields of the line by position (``schema.LAYOUT``).

    Fields may be quoted, with a ';' or a doubled quote inside.  Missing fields at the end are null, empty lines
    are left out, repeated ones stay.  A line with more fields than the layout has an unquoted ';' in its
    free text: the fields before the product name are sure and kept, the later ones cannot be placed and are
    null.  ``too_long`` marks such lines.
    """
    schema = ", ".join(f"`{c}` string" for c in LAYOUT)
    options = {k: CSV_OPTIONS[k] for k in ("sep", "quote", "escape", "mode")}
    kept = [c for c in delivered.columns if c != line]
    separators = F.regexp_count(F.regexp_replace(line, QUOTED_FIELD, "$1"), F.lit(";"))
    rows = delivered.where(F.trim(line) != "").select(
        *kept, F.from_csv(line, schema, options).alias("_f"), (separators >= len(LAYOUT)).alias("too_long"))
    too_long = F.col("too_long")
    return rows.select(*kept, *[null_if_token(F.col(f"_f.{c}") if i < FIRST_TEXT else F.when(~too_long, F.col(f"_f.{c}"))).alias(c)
                                for i, c in enumerate(LAYOUT)], "too_long")
