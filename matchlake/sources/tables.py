"""Readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.session import apply_job_settings


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).silver_matches``.

    Tables given by name take the place of those in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, **newer: DataFrame):
        self.spark = spark
        self.folder = folder
        self.__dict__.update(newer)
        apply_job_settings(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
