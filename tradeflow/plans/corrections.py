"""What later deliveries overwrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.joins import small_side
from tradeflow.plans.sql import L_CTE
from tradeflow.session import stage


def date_replacements(decl: DataFrame) -> DataFrame:
    """One row for every time a delivery replaced the lines of a document date.

    Deliveries arrive in the order of their time and name, and each replaces the dates it holds, so a date
    of n deliveries gives n - 1 rows.  Each compares a delivery with the one before: lines, CIF, and the
    declarations that the new lines no longer have.  A few late lines that wiped out a whole day show as
    a large loss of declarations.  Undated lines are left out.
    """
    delivery = ["DD", "src_mtime", "src_file"]
    dated = decl.where(F.col("DD").isNotNull())
    in_order = Window.partitionBy("DD").orderBy("src_mtime", "src_file")
    before = {"old_file": "src_file", "old_mtime": "src_mtime", "lines_before": "lines_after", "cif_before": "cif_after"}
    history = stage(dated.groupBy(*delivery).agg(F.count("*").alias("lines_after"), F.sum("CIF_ITEM").alias("cif_after"))
                    .withColumns({name: F.lag(c).over(in_order) for name, c in before.items()} | {"n": F.row_number().over(in_order)}), "date-history")

    # A declaration is lost where the next delivery of its date lacks it.
    held = (dated.where(F.col("NUMENCRIPTADO").isNotNull()).select(*delivery, "NUMENCRIPTADO").distinct()
            .join(small_side(history.select(*delivery, "n")), delivery))
    again = F.lead("n").over(Window.partitionBy("DD", "NUMENCRIPTADO").orderBy("n"))
    lost = (held.select("DD", (F.col("n") + 1).alias("n"), again.alias("again")).where(~F.col("again").eqNullSafe(F.col("n")))
            .groupBy("DD", "n").agg(F.count("*").alias("lost")))
    return history.where("n > 1").join(lost, ["DD", "n"], "left").select(
        "DD", "src_file", "src_mtime", "old_file", "old_mtime", "lines_before", "lines_after", "cif_before", "cif_after",
        F.coalesce("lost", F.lit(0)).alias("declarations_lost"))


DATE_REPLACEMENTS_SQL = L_CTE + """,
G AS (SELECT DD, src_mtime, src_file, count(*) AS lines, sum(CIF_ITEM) AS cif FROM L WHERE DD IS NOT NULL GROUP BY ALL),
N AS (SELECT *, lag(src_file) OVER w AS old_file, lag(src_mtime) OVER w AS old_mtime, lag(lines) OVER w AS lines_before,
             lag(cif) OVER w AS cif_before FROM G WINDOW w AS (PARTITION BY DD ORDER BY src_mtime, src_file))
SELECT DD, src_file, src_mtime, old_file, old_mtime, lines_before, lines AS lines_after, cif_before, cif AS cif_after,
  (SELECT count(DISTINCT o.NUMENCRIPTADO) FROM L o WHERE o.DD = N.DD AND o.src_file = N.old_file AND o.src_mtime = N.old_mtime
     AND NOT EXISTS (SELECT 1 FROM L x WHERE x.DD = N.DD AND x.src_file = N.src_file AND x.src_mtime = N.src_mtime
                     AND x.NUMENCRIPTADO = o.NUMENCRIPTADO)) AS declarations_lost
FROM N WHERE old_file IS NOT NULL"""
