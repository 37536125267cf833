"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition values such as DD=01012024 must stay text when a table is read back.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


# Settings fixed when the Spark context starts (used by ``create_session`` only): no web UI, and
# checkpoint files of intermediates are deleted once nothing references them any more.
CONTEXT_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def create_session(master: str | None = None, app_name: str = "tradeflow",
                   extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **CONTEXT_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a private folder (registered as its checkpoint dir); on a cluster the
    setting is required, since a machine-local folder is not visible to all
    executors.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        # The setting itself cannot change in a running session; the context remembers the folder.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-"))
        d = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tradeflow/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute a small intermediate result once and cut its lineage.

    Uses a reliable checkpoint in the shared folder (``spark.checkpoint.dir``),
    so a lost executor never forces the upstream scan to run again.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


# Bounded results up to this many rows are kept as local data instead of a checkpoint.
LOCAL_ROWS = 1000


def keep_small(df, bound: int):
    """Compute a result proven to hold at most ``bound`` rows once and cut its lineage.

    Up to ``LOCAL_ROWS`` rows come back once as local data (one job, nothing
    written, the plan then knows the exact size); a larger bound falls back to
    ``materialize``.  The bound is checked: more rows raise instead of being cut.
    """
    if bound > LOCAL_ROWS:
        return materialize(df)
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} rows, got more")
    return df.sparkSession.createDataFrame(rows, schema=df.schema)


def stage(df, purpose: str, compression: str | None = None):
    """Write ``df`` once as a Parquet table in a fresh folder of the shared folder and read it back.

    Used for a narrow projection that several passes read: each pass then
    scans a few typed columns instead of recomputing the upstream plan, and
    the lineage is cut (a lost executor re-reads the table).  The folder, made
    by this call, is removed when the application's file system closes, so
    repeated reports do not pile up copies in the shared folder.  Without
    ``compression`` the session's codec for Parquet files holds.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression=compression)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    return spark.read.parquet(path)
