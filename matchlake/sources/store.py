"""Stored tables with all-or-nothing publishing, plus keyed upserts.

A stored table set lives under one root folder::

    <root>/<table>/attempt=<id>/part-*.parquet   one folder per table and attempt to write it
    <root>/_manifests/part-*.json                one row per published table: its version and folder

A run writes every table into new folders first and adds the manifest rows last, in one file. Readers
take, per table, the newest version that a manifest names. A run that stops early thus publishes nothing,
leaves the previous version readable and is not in the way of the next run, which writes folders of its
own. Several tables written by one run (matches and their balls) become visible together, and a job can
read the current version while writing the next.

A table that is published as :class:`Changes` is cut into buckets by a hash of its key. Each bucket has its own
folder and manifest row, so that a run writes only the buckets that its changes fall into::

    <root>/<table>/attempt=<id>/bucket=<n>/part-*.parquet
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import materialize

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("table_version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("n_buckets", T.IntegerType()),
])
N_BUCKETS = 64


@dataclass
class Changes:
    """Rows that take the place of all stored rows with a key in ``replaced`` (by default, their own keys)."""

    key: str
    rows: DataFrame
    replaced: DataFrame | None = None
    n_buckets: int = N_BUCKETS


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root.rstrip('/')}/_manifests"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def _published(spark: SparkSession, root: str) -> dict[str, list[Row]]:
    """The newest published version of each table, or of each of its buckets."""
    m = _manifests(spark, root)
    if m is None:
        return {}
    newest = m.groupBy("table_name", "bucket").agg(F.max(F.struct("table_version", "folder", "n_buckets", "rows")).alias("newest"))
    found: dict[str, list[Row]] = {}
    for r in newest.select("table_name", "bucket", "newest.*").collect():
        found.setdefault(r.table_name, []).append(r)
    return found


def current_versions(spark: SparkSession, root: str) -> dict[str, int]:
    """Newest published version of each table."""
    return {name: max(r.table_version for r in rows) for name, rows in _published(spark, root).items()}


def current_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """The folders of a table's newest published version."""
    return [f"{root.rstrip('/')}/{r.folder}" for r in _published(spark, root)[table] if r.folder]


def superseded_folders(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Folders of published versions older than the newest ``keep`` of each table, for removal by their owner.

    A job may still be reading the version before the current one, so keep at least two.
    """
    order = Window.partitionBy("table_name", "bucket").orderBy(F.desc("table_version"))
    rows = _manifests(spark, root).withColumn("age", F.row_number().over(order)).where(F.col("age") > keep)
    return rows.select("table_name", "table_version", F.concat(F.lit(f"{root.rstrip('/')}/"), "folder").alias("folder"))


def read_current(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The published version of ``table``; an empty table when none was published."""
    return _read(spark, root, _published(spark, root).get(table, []), schema)


def _read(spark: SparkSession, root: str, published: list[Row], schema: T.StructType) -> DataFrame:
    folders = [f"{root.rstrip('/')}/{r.folder}" for r in published if r.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def read_touched(spark: SparkSession, root: str, table: str, keys: DataFrame, schema: T.StructType) -> DataFrame:
    """Those buckets of the published version that may hold the given keys (one column)."""
    published = _published(spark, root).get(table, [])
    if any(r.bucket is not None for r in published):
        touched = {r[0] for r in keys.select(_bucket(keys.columns[0], published[0].n_buckets)).distinct().collect()}
        published = [r for r in published if r.bucket in touched]
    return _read(spark, root, published, schema)


def _write_changes(spark: SparkSession, root: str, table: str, changes: Changes) -> list[tuple]:
    """Write every bucket that the changes touch anew; returns table, folder, rows, bucket and n_buckets of each."""
    replaced = materialize((changes.rows if changes.replaced is None else changes.replaced).select(changes.key).distinct())
    published = _published(spark, root).get(table, [])
    n_buckets = next((r.n_buckets for r in published if r.n_buckets), changes.n_buckets)
    stored = read_touched(spark, root, table, replaced, changes.rows.schema)
    folder = f"{table}/attempt={uuid.uuid4().hex}"
    rows = replace_children(stored, replaced, changes.rows, changes.key).withColumn("bucket", _bucket(changes.key, n_buckets))
    rows.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{root}/{folder}")
    written = spark.read.schema(rows.schema).parquet(f"{root}/{folder}")
    counts = {r.bucket: r["count"] for r in written.groupBy("bucket").count().collect()}
    touched = {r[0] for r in replaced.select(_bucket(changes.key, n_buckets)).distinct().collect()}
    # A bucket that has lost all of its rows has no folder.
    return [(table, f"{folder}/bucket={b}" if b in counts else None, counts.get(b, 0), b, n_buckets) for b in sorted(touched)]


def write_unpublished(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write tables into new folders under ``root`` that no reader sees yet; returns the folder of each."""
    attempt = uuid.uuid4().hex
    folders = {name: f"{name}/attempt={attempt}" for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{folders[name]}")
    return folders


def _commit(spark: SparkSession, root: str, written: list[tuple], run_time) -> None:
    version = max(current_versions(spark, root).values(), default=0) + 1
    when = run_time or dt.datetime.now(dt.timezone.utc)
    rows = [(name, version, folder, n, when, bucket, n_buckets) for name, folder, n, bucket, n_buckets in written]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_manifests")


def commit(spark: SparkSession, root: str, folders: dict[str, str], run_time=None) -> dict[str, int]:
    """Publish written folders together as the next version; returns the row count of each table."""
    root = root.rstrip("/")
    counts = {name: spark.read.parquet(f"{root}/{folder}").count() for name, folder in folders.items()}
    _commit(spark, root, [(name, folder, counts[name], None, None) for name, folder in folders.items()], run_time)
    return counts


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame | Changes], run_time=None) -> dict[str, int]:
    """Write every table as a new version and publish them together; returns the row count of each.

    Of a table given as :class:`Changes`, only the buckets with changed keys are written. A table keeps the form,
    whole or in buckets, that it was first published in.
    """
    root = root.rstrip("/")
    written = []
    for name, folder in write_unpublished(spark, root, {n: t for n, t in tables.items() if isinstance(t, DataFrame)}).items():
        written.append((name, folder, spark.read.parquet(f"{root}/{folder}").count(), None, None))
    for name, changes in tables.items():
        if isinstance(changes, Changes):
            written += _write_changes(spark, root, name, changes)
    if written:
        _commit(spark, root, written, run_time)
    published = _published(spark, root)
    return {name: sum(r.rows for r in published.get(name, [])) for name in tables}


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows replace stored rows with the same key; other stored rows stay.

    The batch must hold one row per key. Applying the same batch twice gives
    the same rows.
    """
    kept = stored.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def replace_children(stored_children: DataFrame, parents: DataFrame, new_children: DataFrame, key: str) -> DataFrame:
    """All stored children of every parent in ``parents`` give way to ``new_children``.

    A parent with no new children ends with none.
    """
    kept = stored_children.join(parents.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new_children.select(*stored_children.columns))
