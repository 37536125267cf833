"""Date text of the declarations: ``ddMMyyyy`` strings with common defects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_dd(c: Column) -> Column:
    """Left-pad to 8 with zeros (longer text is cut to 8), keep only 8 digits other than all zeros.

    ``'5012024'`` gives ``'05012024'``; ``'00000000'``, ``'abc'`` and null give null.
    """
    padded = F.lpad(c, 8, "0")
    return F.when(padded.rlike("^[0-9]{8}$") & (padded != F.lit("00000000")), padded)


def parse_ddmmyyyy(c: Column) -> Column:
    """``ddMMyyyy`` text -> date; null unless 8 digits forming a real day."""
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "ddMMyyyy"))


def file_year(c: Column) -> Column:
    """Year of a monthly file: the first run of four digits in its name, else null."""
    return F.nullif(F.regexp_extract(c, "([0-9]{4})", 1), F.lit("")).try_cast("int")
