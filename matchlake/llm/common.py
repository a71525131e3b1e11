"""Helpers that the text operators share: table access, stored intermediates, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchlake.session import scratch_path

# Texts can be very long, so a batch that goes to Python holds few of them.
ROWS_PER_BATCH = 1000

UPPER = bytes(range(65, 91))
#: Lower-cases A to Z and leaves every other byte as it is.
ASCII_LOWER = bytes.maketrans(UPPER, UPPER.lower())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, with the session's Arrow batches kept small enough for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches, and let Python workers find this package where the caller has it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()


def map_batches(df: DataFrame, batch_rows: Callable[[pa.RecordBatch], dict[str, Any]], schema: str) -> DataFrame:
    """Apply a function from a batch to columns; an output batch is made for every input batch."""
    small_batches(df.sparkSession)
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in _parsed(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = batch_rows(batch)
                yield pa.record_batch([_column(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _column(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def _parsed(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


_KEPT: dict[str, Any] = {}


def once_per_worker(key: str, build: Callable[[], Any]) -> Any:
    """A value that is costly to build, kept by a Python worker from task to task.

    Only the newest is kept, so a worker's memory holds one model at a time.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]
