"""Captured HTTP responses: the append-only response log and JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.jsondoc import with_document

# Endpoint prefix of the venue page summaries; a page title is appended.
SUMMARY_URL_PREFIX = "https://en.wikipedia.org/api/rest_v1/page/summary/"

LOG_COLUMNS = [
    "response_id", "source", "url", "log_url", "status_code", "response_body", "response_text",
    "content_sha256", "headers", "fetched_at",
]


def says_json(headers: Column) -> Column:
    """The content type names ``application/json``, in any case."""
    return F.coalesce(F.lower(headers["content-type"]).contains("application/json"), F.lit(False))


def content_hash(body: Column) -> Column:
    """Lower-case hex SHA-256 of the body's UTF-8 bytes."""
    return F.sha2(F.encode(body, "UTF-8"), 256)


def response_landing(captures: DataFrame) -> DataFrame:
    """Log rows for captures below status 400: hash, JSON body when JSON, raw text always.

    ``log_url`` drops the query string (which carries the API key) and is
    meant for logs only; ``url`` keeps it.
    """
    kept = with_document(captures.filter(F.col("status_code") < 400), "body")
    json_body = F.when(says_json(F.col("headers")) & F.col("doc").isNotNull(), F.col("body"))
    return kept.select(
        "response_id",
        "source",
        "url",
        F.substring_index(F.col("url"), "?", 1).alias("log_url"),
        "status_code",
        json_body.alias("response_body"),
        F.col("body").alias("response_text"),
        content_hash(F.col("body")).alias("content_sha256"),
        "headers",
        "fetched_at",
    )


def json_responses(captures: DataFrame, source: str) -> DataFrame:
    """Status-200 responses of ``source`` whose content type says JSON and whose body parses.

    Adds the parsed body as ``doc``.
    """
    ok = (F.col("source") == source) & (F.col("status_code") == 200) & says_json(F.col("headers"))
    return with_document(captures.filter(ok), "body").filter(F.col("doc").isNotNull())


def latest_response_per_url(captures: DataFrame, source: str = "wikipedia") -> DataFrame:
    """The newest successful JSON response per URL (ties broken by the larger response id).

    The newest is found from times and ids alone, combined map-side, so that a URL with most of the
    captures never gathers in one task; bodies are then fetched for the chosen responses only.
    """
    newest = json_responses(captures, source).groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("newest"))
    return captures.join(newest.select("newest.response_id"), "response_id").select(
        "url", "response_id", "fetched_at", F.col("body").alias("response_body"), content_hash(F.col("body")).alias("content_sha256"))
