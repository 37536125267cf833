"""Load monthly declaration files as they arrive, with Structured Streaming.

The file source picks up new text files (oldest modification time first,
``maxFilesPerTrigger`` per micro-batch) and records progress in the stream's
checkpoint folder, so a restart neither loses nor repeats files.  Each
micro-batch runs ``apply_deliveries`` through ``foreachBatch``:

* a dated line replaces its date only if its delivery comes later, in
  (modification time, file name) order, than the delivery that currently owns
  the date (kept in the small date-owner log next to the ledger, so the table
  is never listed) -- so the outcome does not depend on arrival order, and
  replaying an old file changes nothing;
* the undated lines of a delivery replace those of earlier deliveries of the
  same file name (older ones are hidden through the ledger, see
  ``plans.loads.read_table``);
* one ledger row per delivery is appended after the data is written.

Writes are dynamic partition overwrites of the touched (ano, DD) partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.normalize import declarations
from tradeflow.plans.loads import (LEDGER_SCHEMA, REPLACING_KINDS, append_ledger, append_owners, date_winners, epoch_seconds,
                                   last_deliveries, ledger_rows, lines_of, load_figures, path_exists, read_owners, write_table)
from tradeflow.schema import LINE_COLUMNS
from tradeflow.session import materialize
from tradeflow.sources.text_files import CSV_OPTIONS, _schema, _with_source

FILES_PER_BATCH = 50


def apply_deliveries(lines: DataFrame, table: str, ledger: str, kind: str = "stream") -> None:
    """Merge raw lines of one or more deliveries into the table (see module docstring).

    The lines are read twice: once for the figures that decide what is replaced, once to write them.
    """
    spark = lines.sparkSession
    figures = load_figures(lines)
    newer = F.col("owner").isNull() | (F.col("winner") > F.col("owner"))
    winners = materialize(date_winners(figures).join(read_owners(spark, ledger), "DD", "left").where(newer).select("DD", "winner"))

    files = last_deliveries(figures)
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("load_kind").isin(REPLACING_KINDS)) \
            .groupBy(F.col("archivo").alias("src_file")).agg(F.max("mtime").alias("_seen"))
        files = files.join(seen, "src_file", "left").where(F.col("_seen").isNull() | (epoch_seconds(F.col("last")) > F.col("_seen")))

    write_table(lines_of(declarations(lines), winners, files), table, dynamic=True)
    append_owners(winners, ledger)
    append_ledger(ledger_rows(figures), ledger, kind)


def start_load(lines: DataFrame, checkpoint: str, *steps: Callable[[DataFrame], None],
               available_now: bool = True) -> StreamingQuery:
    """Start a stream that hands every micro-batch of raw ``lines`` to ``steps``, one after another.

    The steps must allow a repeated batch: after a stop between two of them, the batch runs again.  A delivery
    must arrive within one micro-batch, as a file does.  ``available_now`` processes everything present and
    stops (a scheduled catch-up run); otherwise the query keeps polling.
    """
    def run(batch: DataFrame, _: int) -> None:
        for step in steps:
            step(batch)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_file_load(spark: SparkSession, source: str, table: str, ledger: str, checkpoint: str,
                    names: list[str] | None = None, files_per_batch: int = FILES_PER_BATCH,
                    available_now: bool = True, glob: str | None = None,
                    also: Sequence[Callable[[DataFrame], None]] = ()) -> StreamingQuery:
    """Start the stream over text files under ``source``; returns the running query.

    ``also`` names further steps for every micro-batch, such as keeping a summary current
    (``streaming.live_summary``).  See ``start_load`` for ``available_now``.
    """
    names = list(names or LINE_COLUMNS)
    reader = spark.readStream.schema(_schema(names)).options(**CSV_OPTIONS) \
        .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = _with_source(reader.csv(source), names)
    return start_load(lines, checkpoint, lambda batch: apply_deliveries(batch, table, ledger), *also, available_now=available_now)
