"""Lookup tables: the team spelling CSV and the venue alias list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.sources.responses import SUMMARY_URL_PREFIX


def read_team_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The team spelling lookup from a CSV with a header row, with declared column types."""
    return spark.read.schema(schemas.TEAM_LOOKUP).option("header", "true").option("mode", "FAILFAST").csv(path)


def venue_aliases_from_pairs(spark: SparkSession, pairs) -> DataFrame:
    """The venue alias list from (venue_alias, wiki_title) pairs, such as a parsed YAML list."""
    return spark.createDataFrame(list(pairs), schemas.VENUE_ALIASES)


def venue_titles_to_fetch(aliases: DataFrame, url_prefix: str = SUMMARY_URL_PREFIX) -> DataFrame:
    """Distinct page titles of the alias list (byte order) and the summary URL of each."""
    titles = aliases.select("wiki_title").distinct()
    return titles.select("wiki_title", F.concat(F.lit(url_prefix), F.col("wiki_title")).alias("url")).orderBy("wiki_title")
