"""Continuous landing with Structured Streaming.

Sources are folders of Parquet files read as append-only streams with their
declared schemas. Fixture versions are aggregated in Spark's state store; other
micro-batches are merged into a stored table with ``foreachBatch``. The merge is idempotent (keyed by id, newest version wins),
so a batch replayed after a restart changes nothing, and the query's
checkpoint records which files were processed. Per-batch counts (rows seen,
rows rejected) are appended to a small log beside the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchlake import schemas
from matchlake.operators import parsing as P
from matchlake.session import materialize
from matchlake.sources import archives, responses, store

BRONZE_STATE = T.StructType([*schemas.BRONZE_MATCHES.fields, T.StructField("landed_at", T.TimestampType())])
FIXTURE_STATE = T.StructType([
    *schemas.SILVER_FIXTURES.fields,
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
])
FIXTURE_BUCKETS = 8


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """What ``<folder>/<table>*.parquet`` names, files or folders of part files, as a stream."""
    reader = spark.readStream.schema(schemas.INPUT_TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _log_batch(spark: SparkSession, root: str, batch_id: int, counts: dict[str, int]) -> None:
    rows = [(batch_id, k, int(v), dt.datetime.now(dt.timezone.utc)) for k, v in counts.items()]
    spark.createDataFrame(rows, "batch_id long, counter string, value long, logged_at timestamp") \
        .coalesce(1).write.mode("append").parquet(f"{root}/_batch_log")


# Match files -> bronze -------------------------------------------------------------------

def merge_match_batch(stored: DataFrame, batch: DataFrame, processed_at, url_template: str) -> DataFrame:
    """Newest valid member per match id across the stored table and the batch.

    Order: landing time, then text in byte order. A replaced row takes the
    batch's processing time as ``ingested_at``; a late, older member never
    replaces a newer one, and replaying a batch changes nothing.
    """
    members = archives.json_members(batch).select("match_id", "landed_at", F.col("raw_text").alias("raw_content"))
    newest = archives.newest_per_match(members)
    cand = newest.select(
        "match_id",
        archives.source_url(F.col("match_id"), url_template).alias("source_url"),
        "raw_content",
        F.lit(processed_at).cast("timestamp").alias("ingested_at"),
        "landed_at",
    )
    both = stored.select(*BRONZE_STATE.fieldNames()).withColumn("__old", F.lit(1)).unionByName(
        cand.withColumn("__old", F.lit(0))
    )
    # Ties on (landed_at, text) keep the stored row, so a replay keeps its time.
    best = both.groupBy("match_id").agg(
        F.max(F.struct("landed_at", "raw_content", "__old", "source_url", "ingested_at")).alias("__b")
    )
    return best.select("match_id", "__b.source_url", "__b.raw_content", "__b.ingested_at", "__b.landed_at")


def start_match_landing(
    spark: SparkSession, source_folder: str, state_root: str, checkpoint: str,
    url_template: str = archives.MATCH_URL_TEMPLATE, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = read_stream(spark, source_folder, "match_files", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        stored = store.read_current(spark, state_root, "bronze_matches", BRONZE_STATE)
        merged = merge_match_batch(stored, batch, dt.datetime.now(dt.timezone.utc), url_template)
        counts = archives.landing_counts(batch).first().asDict()
        store.publish(spark, state_root, {"bronze_matches": merged})
        _log_batch(spark, state_root, batch_id, counts)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Captures -> response log -----------------------------------------------------------------

def start_response_landing(
    spark: SparkSession, source_folder: str, log_path: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's landable captures whose ``response_id`` is not yet in the log."""
    stream = read_stream(spark, source_folder, "http_responses", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        from matchlake.plans.ingest import append_responses

        n = append_responses(spark, batch, log_path)
        _log_batch(spark, f"{log_path.rstrip('/')}_meta", batch_id, {"landed": n})

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Fixture pages -> fixture state ---------------------------------------------------------------

def fixture_versions(stream: DataFrame, markers=P.LEAGUE_MARKERS) -> DataFrame:
    """The latest version of every fixture in a stream of captures, kept in Spark's state store.

    Versions compare by (fetched_at, response id, position), so a late capture with an older time never overrides a
    newer version, and repeated captures change nothing. Rejected pages are counted in the query's progress.
    """
    pages = responses.json_responses(stream, "cricketdata").withColumn("reason", P.page_rejection("doc")) \
        .observe("pages", F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    rows = P.parse_fixtures(pages, markers).withColumn("parsed_at", F.lit(None).cast("timestamp"))
    order = ["fetched_at", "raw_response_id", "position"]
    rest = [c for c in FIXTURE_STATE.fieldNames() if c not in ("fixture_id", *order)]
    return rows.groupBy("fixture_id").agg(F.max(F.struct(*order, *rest)).alias("v")).select("fixture_id", "v.*").select(*FIXTURE_STATE.fieldNames())


def start_fixture_state(
    spark: SparkSession, source_folder: str, state_root: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored table ``fixtures`` at the latest versions. A micro-batch brings only the fixtures that changed
    in it, and only the buckets of the table that hold them are written."""
    def each(batch: DataFrame, batch_id: int) -> None:
        store.publish(spark, state_root, {"fixtures": store.Changes("fixture_id", materialize(batch), n_buckets=FIXTURE_BUCKETS)})

    writer = fixture_versions(read_stream(spark, source_folder, "http_responses", max_files)).writeStream.outputMode("update") \
        .foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
