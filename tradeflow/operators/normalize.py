"""Raw declaration lines -> typed declarations (the table every report reads)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import null_if_token, parse_amount
from tradeflow.functions.numbers import PLAIN_DECIMAL
from tradeflow.schema import AMOUNT_COLUMNS, LINE_COLUMNS, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "\\'") + "'" for t in NULL_TOKENS)


def _token_sql(c: str) -> str:
    return f"CASE WHEN `{c}` IN ({_TOKENS}) THEN NULL ELSE `{c}` END"


def clean_sql(c: str) -> str:
    """Spark SQL text normalising one raw text column (see ``declarations``)."""
    v = _token_sql(c)
    if c in AMOUNT_COLUMNS:
        d = f"replace({v}, ',', '.')"
        return f"CASE WHEN {d} RLIKE '{PLAIN_DECIMAL}' THEN try_cast({d} AS DOUBLE) END AS `{c}`"
    if c == "DD":
        p = f"lpad({v}, 8, '0')"
        return f"CASE WHEN {p} RLIKE '^[0-9]{{8}}$' AND {p} <> '00000000' THEN {p} END AS `DD`"
    return f"{v} AS `{c}`"


def declarations(lines: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Normalise raw lines (``src_file``, ``src_mtime`` and the text columns).

    ``more`` names further columns to keep after the usual ones, as delivered but for missing-value tokens.

    * every text cell equal to a missing-value token becomes null;
    * amounts with a decimal comma become double (unparseable text -> null);
    * ``DD`` is padded/cut to 8 digits or null; ``fecha`` is its date, null for
      impossible days; ``ano`` is the integer of its characters 5-8;
    * ``file_year`` is the first run of four digits in the file name.

    One output row per input row: nothing is dropped or de-duplicated.  The
    projection is handed to Spark as one SQL select list (built-in functions
    only), so it is analysed once, stays in whole-stage codegen, and Catalyst
    prunes the columns a report does not use.
    """
    present = set(lines.columns)
    cols = [clean_sql(c) if c in present else
            f"CAST(NULL AS {'DOUBLE' if c in AMOUNT_COLUMNS else 'STRING'}) AS `{c}`" for c in LINE_COLUMNS]
    base = lines.selectExpr(
        "src_file", "src_mtime",
        "try_cast(nullif(regexp_extract(src_file, '([0-9]{4})', 1), '') AS INT) AS file_year",
        *cols, *[f"{_token_sql(c)} AS `{c}`" if t == "string" else f"`{c}`" for c, t in lines.select(*more).dtypes])
    return base.selectExpr("*", "try_to_date(DD, 'ddMMyyyy') AS fecha", "try_cast(substring(DD, 5, 4) AS INT) AS ano")


def rejected_amounts(lines: DataFrame) -> F.Column:
    """Number of a raw line's amount cells that hold text which is not a number (they load as null)."""
    cells = [null_if_token(F.col(c)) for c in AMOUNT_COLUMNS if c in lines.columns]
    return sum((F.when(c.isNotNull() & parse_amount(c).isNull(), 1).otherwise(0) for c in cells), F.lit(0))
