"""Ingest jobs: bronze landing and the three silver refreshes.

Each refresh has two layers: a pure function from input DataFrames to the
refreshed table (used by the catalog and by tests), and a job that reads
stored tables, runs the function and publishes the result through
:mod:`matchlake.sources.store` so that a stopped run changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.jsondoc import with_document
from matchlake.operators import parsing as P
from matchlake.session import materialize
from matchlake.sources import archives, responses, store


class OrphanAliases(ValueError):
    """Venue aliases name pages that were never parsed."""


@dataclass
class MatchRefresh:
    matches: DataFrame  # refreshed silver matches
    deliveries: DataFrame  # refreshed silver balls
    rejected: DataFrame  # match_id, reason
    new_matches: DataFrame  # rows parsed in this run
    new_deliveries: DataFrame


def parsed_bronze(bronze: DataFrame, limit: int | None = None) -> DataFrame:
    """Bronze rows with the parsed document and its rejection reason (NULL when valid)."""
    rows = bronze
    if limit is not None:
        rows = rows.orderBy("match_id").limit(limit)
    return with_document(rows, "raw_content").withColumn("reason", P.match_rejection("doc"))


def match_refresh(
    bronze: DataFrame,
    silver_matches: DataFrame,
    silver_deliveries: DataFrame,
    run_time,
    limit: int | None = None,
) -> MatchRefresh:
    """Validate, flatten and upsert: valid documents replace their match row and all its balls."""
    # Parsed and checked once; matches, balls and rejects all read this.
    parsed = materialize(parsed_bronze(bronze, limit).select("match_id", "ingested_at", "doc", "reason"))
    valid = parsed.filter(F.col("reason").isNull())
    new_matches = P.flatten_matches(valid, run_time).select(*P.MATCH_COLUMNS)
    new_balls = P.flatten_deliveries(valid).select(*P.DELIVERY_COLUMNS)
    matches = store.upsert(silver_matches.select(*P.MATCH_COLUMNS), new_matches, ["match_id"])
    balls = store.replace_children(silver_deliveries.select(*P.DELIVERY_COLUMNS), new_matches, new_balls, "match_id")
    rejected = parsed.filter(F.col("reason").isNotNull()).select("match_id", "reason")
    return MatchRefresh(matches, balls, rejected, new_matches, new_balls)


def venue_refresh(captures: DataFrame, aliases: DataFrame, stored_venues: DataFrame | None, run_time):
    """Venue rows from the newest summary per page, upserted by title; plus the alias list.

    Returns (venues, aliases, orphan aliases). The newest response is picked
    first and validated after, so a bad newest body yields no venue for that
    page even if an older body was good.
    """
    picked = responses.latest_response_per_url(captures, "wikipedia")
    picked = with_document(picked, "response_body")
    rows = P.parse_venues(picked)
    # One row per title; if two pages ever share a title the larger response id wins.
    best = rows.groupBy("wiki_title").agg(F.max(F.struct("raw_response_id", *[
        c for c in P.VENUE_COLUMNS if c not in ("wiki_title", "raw_response_id")
    ])).alias("__v"))
    venues = best.select("wiki_title", "__v.*").select(*P.VENUE_COLUMNS).withColumn(
        "parsed_at", F.lit(run_time).cast("timestamp")
    )
    if stored_venues is not None:
        venues = store.upsert(stored_venues.select(*venues.columns), venues, ["wiki_title"])
    alias_rows = aliases.select("venue_alias", "wiki_title").dropDuplicates(["venue_alias"])
    orphans = alias_rows.join(venues.select("wiki_title"), "wiki_title", "left_anti")
    return venues, alias_rows, orphans


def fixture_pages(captures: DataFrame) -> DataFrame:
    """Status-200 JSON fixture pages with the parsed body and rejection reason."""
    pages = responses.json_responses(captures, "cricketdata")
    return pages.withColumn("reason", P.page_rejection("doc"))


def fixture_refresh(captures: DataFrame, stored: DataFrame | None, run_time, markers=P.LEAGUE_MARKERS) -> DataFrame:
    """The latest version of every fixture from valid pages, upserted by id."""
    rows = P.parse_fixtures(fixture_pages(captures), markers)
    latest = P.latest_fixture_state(rows).withColumn("parsed_at", F.lit(run_time).cast("timestamp"))
    if stored is not None:
        latest = store.upsert(stored.select(*latest.columns), latest, ["fixture_id"])
    return latest


def validate_documents(bronze: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per document of the three kinds with its validity and reason."""
    m = parsed_bronze(bronze).select(
        F.lit("match").alias("kind"), F.col("match_id").alias("doc_id"), "reason"
    )
    v = responses.json_responses(captures, "wikipedia").select(
        F.lit("venue").alias("kind"), F.col("response_id").cast("string").alias("doc_id"),
        P.venue_rejection("doc").alias("reason"),
    )
    f = fixture_pages(captures).select(
        F.lit("fixture_page").alias("kind"), F.col("response_id").cast("string").alias("doc_id"), "reason"
    )
    return m.unionByName(v).unionByName(f).withColumn("is_valid", F.col("reason").isNull()).select(
        "kind", "doc_id", "is_valid", "reason"
    )


def ingest_summary(bronze: DataFrame, captures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Counts per load: what each of the three loads wrote and rejected."""
    parsed = parsed_bronze(bronze)
    valid = parsed.filter(F.col("reason").isNull())
    m = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("matches"),
        F.count_if(F.col("reason").isNotNull()).alias("errors"),
    )
    balls = P.flatten_deliveries(valid).agg(F.count(F.lit(1)).alias("deliveries"))
    picked = responses.latest_response_per_url(captures, "wikipedia")
    vstat = with_document(picked, "response_body").withColumn("reason", P.venue_rejection("doc")).agg(
        F.count_if(F.col("reason").isNull()).alias("venues"),
        F.count_if(F.col("reason").isNotNull()).alias("errors"),
    )
    astat = aliases.agg(F.count(F.lit(1)).alias("aliases"))
    pages = fixture_pages(captures)
    fixtures = P.parse_fixtures(pages).agg(
        F.count(F.lit(1)).alias("rows_written"), F.count_if("is_league").alias("league_rows")
    )
    pstat = pages.agg(F.count_if(F.col("reason").isNotNull()).alias("errors"))

    def long(df: DataFrame, load: str) -> DataFrame:
        return df.select(
            F.lit(load).alias("load"),
            F.explode(F.map_from_arrays(
                F.array(*[F.lit(c) for c in df.columns]),
                F.array(*[F.col(c).cast("bigint") for c in df.columns]),
            )).alias("counter", "value"),
        )

    return (
        long(m.select("matches", "errors"), "matches")
        .unionByName(long(balls, "matches"))
        .unionByName(long(vstat, "venues"))
        .unionByName(long(astat, "venues"))
        .unionByName(long(fixtures, "fixtures"))
        .unionByName(long(pstat, "fixtures"))
    )


# Jobs over stored tables ----------------------------------------------------------

def land_match_files(
    spark: SparkSession, match_files: DataFrame, bronze_root: str, run_time,
    url_template: str = archives.MATCH_URL_TEMPLATE, seasons=None,
) -> dict[str, int]:
    """Upsert the newest parseable member per match id into the stored bronze table.

    Returns the counts written and skipped. A rerun on the same files gives
    the same rows.
    """
    batch = archives.match_file_landing(match_files, run_time, url_template, seasons)
    counts = _upsert_bronze(spark, batch, bronze_root, run_time)
    skipped = archives.landing_counts(match_files).first().asDict()
    return {"rows": counts["bronze_matches"], **skipped}


def land_archives(spark: SparkSession, path: str, bronze_root: str, run_time, seasons, url_template: str = archives.MATCH_URL_TEMPLATE) -> dict[str, int]:
    """Land documents from the zip archives and loose files under ``path`` in the stored bronze table.

    Only documents of ``seasons`` are kept; of several with one match id, the one from the archive or folder whose
    name comes last. Returns the rows of the table and the counts of skipped files. A rerun on the same files
    changes nothing.
    """
    members = materialize(archives.read_zip_archives(spark, path).unionByName(archives.read_loose_files(spark, path)))
    batch = archives.archive_landing(members, seasons).select(
        "match_id", archives.source_url(F.col("match_id"), url_template).alias("source_url"), "raw_content", F.lit(run_time).cast("timestamp").alias("ingested_at"))
    counts = _upsert_bronze(spark, batch, bronze_root, run_time)
    return {"rows": counts["bronze_matches"], **archives.landing_counts(members, seasons).first().asDict()}


def _upsert_bronze(spark: SparkSession, batch: DataFrame, bronze_root: str, run_time) -> dict[str, int]:
    batch = materialize(batch)
    stored = store.read_touched(spark, bronze_root, "bronze_matches", batch.select("match_id"), schemas.BRONZE_MATCHES)
    # Unchanged documents keep their original landing time, so a rerun changes nothing.
    fresh = batch.join(stored.select("match_id", "raw_content"), ["match_id", "raw_content"], "left_anti")
    return store.publish(spark, bronze_root, {"bronze_matches": store.Changes("match_id", fresh.select(*schemas.BRONZE_MATCHES.names))}, run_time)


def refresh_matches(
    spark: SparkSession, bronze_root: str, silver_root: str, run_time, limit: int | None = None,
) -> dict[str, int]:
    """Parse bronze into silver: matches and balls are published together or not at all.

    Rejected documents are stored with their reason beside the silver tables.
    """
    bronze = store.read_current(spark, bronze_root, "bronze_matches", schemas.BRONZE_MATCHES)
    stored_m = store.read_current(spark, silver_root, "matches", schemas.SILVER_MATCHES)
    stored_d = store.read_current(spark, silver_root, "deliveries", schemas.SILVER_DELIVERIES)
    r = match_refresh(bronze, stored_m, stored_d, run_time, limit)
    counts = store.publish(
        spark, silver_root,
        {"matches": store.Changes("match_id", r.new_matches),
         "deliveries": store.Changes("match_id", r.new_deliveries, replaced=r.new_matches),
         "rejected_matches": r.rejected},
        run_time,
    )
    return {
        "matches_written": r.new_matches.count(),
        "balls_written": r.new_deliveries.count(),
        "errors": counts["rejected_matches"],
    }


def refresh_venues(spark: SparkSession, captures: DataFrame, aliases: DataFrame, silver_root: str, run_time) -> dict[str, int]:
    """Upsert venues and aliases; fail before publishing when an alias names no venue."""
    stored = store.read_current(spark, silver_root, "venues", schemas.SILVER_VENUES)
    venues, alias_rows, orphans = venue_refresh(captures, aliases, stored, run_time)
    missing = orphans.limit(5).collect()
    if missing:
        names = ", ".join(r["wiki_title"] for r in missing)
        raise OrphanAliases(f"aliases name venue pages that were never parsed: {names}")
    stored_aliases = store.read_current(spark, silver_root, "venue_aliases", schemas.VENUE_ALIASES)
    merged_aliases = store.upsert(stored_aliases, alias_rows, ["venue_alias"])
    counts = store.publish(spark, silver_root, {"venues": venues, "venue_aliases": merged_aliases}, run_time)
    picked = responses.latest_response_per_url(captures, "wikipedia")
    latest_errors = with_document(picked, "response_body").filter(
        P.venue_rejection("doc").isNotNull()
    ).count()
    return {"venues": counts["venues"], "aliases": counts["venue_aliases"], "errors": latest_errors}


def refresh_fixtures(spark: SparkSession, captures: DataFrame, silver_root: str, run_time) -> dict[str, int]:
    """Upsert the latest fixture versions; counts versions written, league rows and rejected pages."""
    stored = store.read_current(spark, silver_root, "fixtures", schemas.SILVER_FIXTURES)
    fixtures = fixture_refresh(captures, stored, run_time)
    store.publish(spark, silver_root, {"fixtures": fixtures}, run_time)
    pages = fixture_pages(captures)
    versions = P.parse_fixtures(pages)
    stats = versions.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_league").alias("league")).first()
    errors = pages.filter(F.col("reason").isNotNull()).count()
    return {"rows_written": stats["n"], "league_rows": stats["league"], "errors": errors}


def append_responses(spark: SparkSession, captures: DataFrame, log_path: str) -> int:
    """Append new captures to the response log, partitioned by source.

    Response ids already in the log are skipped, so a rerun adds nothing and
    existing rows never change. Only parts of the log whose ids lie in the range
    of the new ones are read: files are sorted by id, so that Parquet's
    statistics tell where ids can be.
    """
    landed = responses.response_landing(captures).dropDuplicates(["response_id"])
    low, high = captures.agg(F.min("response_id"), F.max("response_id")).first()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        existing = spark.read.schema(schemas.RESPONSE_LOG).parquet(log_path).where(F.col("response_id").between(low, high)).select("response_id")
        landed = landed.join(existing, "response_id", "left_anti")
    landed = landed.persist()
    n = landed.count()
    if n:
        landed.repartitionByRange("source", "response_id").sortWithinPartitions("source", "response_id").write.mode("append").partitionBy("source").parquet(log_path)
    landed.unpersist()
    return n
