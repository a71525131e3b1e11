"""Ready-made jobs over a folder of stored tables, one per text operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.circulant_minhash import near_duplicates
from matchlake.llm.collocations import collocations
from matchlake.llm.common import read_table
from matchlake.llm.decontamination import contamination
from matchlake.llm.exact_dedup import exact_duplicates
from matchlake.llm.hilbert_shards import hilbert_shards, name_class, size_class
from matchlake.llm.language_id import identify_languages, train_network
from matchlake.llm.ngram_join import similar_groups
from matchlake.llm.sentencepiece_codec import decode_texts, encode_texts
from matchlake.llm.source_divergence import source_divergence
from matchlake.llm.suffix_dedup import remove_repeated_passages
from matchlake.llm.suffix_tree_lm import score_texts
from matchlake.llm.toxicity import fit_on, score_toxicity
from matchlake.llm.warc import read_archives, write_archives
from matchlake.session import scratch_path

N_SHARDS = 8
#: A row is held out from training when crc32 of its doc_id, modulo 5, is 0.
HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them again."""
    return decode_texts(encode_texts(read_table(spark, folder, "documents"), piece_model_path()), piece_model_path())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards along a Hilbert curve over source, language and size."""
    shards = hilbert_shards(read_table(spark, folder, "documents"),
                            [name_class(F.col("source")), name_class(F.col("lang")), size_class(F.octet_length("text"))],
                            N_SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "cell")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to benchmark passages."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(f"NOT ({HELD_OUT})")
    return score_toxicity(docs, fit_on(docs, labels)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted", "offending")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), n_words=4, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and read all records back."""
    archives = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a suffix tree learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 2"
    return score_texts(docs, F.expr(f"NOT ({held_out})")).select(
        "doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, train_network(docs.where(f"NOT ({HELD_OUT})"))).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur anywhere else."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("removed")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most exclusively."""
    return collocations(read_table(spark, folder, "documents"))


def compared_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and which document of each stays."""
    return near_duplicates(read_table(spark, folder, "documents"), n_words=5, percent=85)
