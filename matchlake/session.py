"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: anything they persist outside the
caller's paths (stream checkpoints, lineage cuts, staged versions) goes under
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Duplicate JSON keys keep the last value, as
# the JSON standard library does; timestamps are read and written as UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
# A task holds a whole column batch of its scan, and a match document takes tens of kilobytes.
ROWS_PER_SCAN_BATCH = 256


def build_session(
    master: str | None = None,
    app_name: str = "matchlake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the settings results depend on to a session someone else created.

    Only JSON duplicate-key handling changes results; time zones are handled
    explicitly in the expressions, so the session's zone is left alone. Python
    workers on this machine get to find the package where the caller has it.
    Scans read few rows at once, so that long documents fit in memory.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    batch = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(batch)) > ROWS_PER_SCAN_BATCH:
        spark.conf.set(batch, str(ROWS_PER_SCAN_BATCH))


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder from ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder of its own, since
    its single machine is the whole cluster; a cluster session without one
    is an error when a folder is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
        set_checkpoint_root(spark, root)
    return root


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name the shared folder; only for sessions that have none."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a shared intermediate once, as a table in the shared checkpoint folder.

    Later stages read only the columns they need, and neither repeat the work
    nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, "shared")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
