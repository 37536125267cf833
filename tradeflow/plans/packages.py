"""Packages of the declaration lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode, drop_flags
from tradeflow.schema import PACKAGE_SLOTS


def package_manifest(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per line and package slot in use: line_id, slot, code, label, packages, id_label.

    ``lines`` has line_id and the package fields of the full layout.  A slot is in use when it has a type or a
    count.  Types are decoded strictly: a code that the dictionary lacks has no label.  Counts that are not whole
    numbers of up to 18 digits are null.  ``id_label`` decodes the line's own package mark.
    """
    named = decode(lines, "ID_BULTOS", dictionary, "BULTO", out="id_label", keep_code=False)
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.trim(f"TPO_BUL{i}").alias("code"), F.trim(f"CANT_BUL{i}").alias("count"))
                      for i in PACKAGE_SLOTS])
    used = F.filter(slots, lambda s: s["code"].isNotNull() | s["count"].isNotNull())
    packages = named.select("line_id", "id_label", F.explode(used).alias("s")).select("line_id", "id_label", "s.*")
    decoded = drop_flags(decode(packages, "code", dictionary, "BULTO", keep_code=False))
    count = F.when(F.col("count").rlike("^[0-9]{1,18}$"), F.col("count").try_cast("long"))
    return decoded.select("line_id", "slot", "code", "label", count.alias("packages"), "id_label")
