"""Running a text function over a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Turns the texts of one batch (None where null) into one array or list per new column.
TextFunction = Callable[[list], Sequence]

SETTINGS = {
    # Texts travel to Python in batches; small ones keep the memory of a task low.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # The operators write several tables one after another; the shuffle files of a finished one go at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that the text operators are meant to run with."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, in a prepared session."""
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def return_memory() -> None:
    """Let this Python worker give freed Arrow buffers back at once; it lives on and serves later stages."""
    pa.set_memory_pool(pa.system_memory_pool())


def map_texts(docs: DataFrame, keep: Sequence[str], new: str, start: Callable[[], TextFunction]) -> DataFrame:
    """Columns ``doc`` (a struct of the ``keep`` columns) and those of the DDL string ``new``.

    ``start`` runs once in every task and returns the function for its batches.  The kept columns
    travel in a struct, so none of their names can clash with a new one.
    """
    fields = StructType.fromDDL(new)
    kept = StructType([docs.schema[c] for c in keep])
    schema = StructType([StructField("doc", kept, False), *fields.fields])

    def run(batches):
        return_memory()
        function = start()
        for batch in batches:
            columns = function(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *[c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc", *fields.names])

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in fields]
    return docs.select(F.struct(*keep).alias("doc"), "text").mapInArrow(run, schema)
