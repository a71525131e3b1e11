"""The corpus pipeline: raw documents in, token ids of a clean training corpus out.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes the result of each stage
to the shared checkpoint folder and reads it back as the documents of the next. All stages but the last
return the columns that they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.common import read_table, stored
from matchlake.llm.decontamination import contamination
from matchlake.llm.exact_dedup import exact_duplicates
from matchlake.llm.jobs import HELD_OUT, piece_model_path
from matchlake.llm.ngram_join import similar_groups
from matchlake.llm.sentencepiece_codec import encode_texts
from matchlake.llm.toxicity import fit_on, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose doc_id isn't rejected; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    labels = read_table(spark, folder, "labels").where(f"NOT ({HELD_OUT})")
    scores = score_toxicity(docs, fit_on(docs, labels))
    return _without(docs, scores.where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts, and one row of each doc_id."""
    copies = exact_duplicates(docs).where("NOT kept").select("doc_id")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = _without(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]), copies)
    return _without(docs, copies.union(repeated)).union(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return _without(docs, similar_groups(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return _without(docs, contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_texts(docs, piece_model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
