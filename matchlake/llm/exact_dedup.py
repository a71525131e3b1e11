"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks at the same place of equally long texts get
the same integer name, and adjacent names are then paired and named again until one name is left
for each document. Names are given by grouping the contents themselves, never by a digest, so two
documents share a name exactly when their texts are equal.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, as_bytes, map_batches, stored

BLOCK_BYTES = 16_384


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of a document's text, A to Z lower-cased; an empty text has one empty block."""

    def cut(batch):
        ids, places, sizes, blocks, digests = [], [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            text = (text or b"").translate(ASCII_LOWER)
            for start in range(0, max(1, len(text)), block_bytes):
                ids.append(doc_id)
                places.append(start // block_bytes)
                sizes.append(len(text))
                blocks.append(text[start : start + block_bytes])
                digests.append(None if start else hashlib.sha256(text).hexdigest())
        return {"doc_id": ids, "place": places, "n_bytes": sizes, "block": blocks, "text_sha256": digests}

    return map_batches(docs.select("doc_id", "text"), cut,
                       "doc_id long, place int, n_bytes long, block binary, text_sha256 string")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z; the largest doc_id stays.

    Returns one row per doc_id: doc_id, keep_id, group_size, kept, text_sha256. A null text counts
    as empty. Rows without a doc_id cannot be named and are left out. A row repeated in full counts
    once; where one doc_id has several texts, the longest of them (then the one with the greatest
    digest) stands for it. Other columns are ignored.

    A name is the largest doc_id among the documents that have the block at that place. It is unique
    because each document has one block there. Texts that a large part of all rows share are combined
    before the shuffle, and the join back can be split by Spark, so that no task gathers such a group.
    """
    blocks = text_blocks(docs.where("doc_id IS NOT NULL"), block_bytes)
    key = ["place", "n_bytes", "block"]
    names = blocks.groupBy(*key).agg(F.max("doc_id").alias("name"))
    named = stored(blocks.join(names, key).select("doc_id", "place", "n_bytes", "name", "text_sha256"), "block-names")
    texts = named.where("place = 0").groupBy("doc_id").agg(
        F.max(F.struct("n_bytes", "text_sha256")).alias("text"), F.count("*").alias("n_rows"))
    # Rows that repeat a doc_id are rare; only their names need to be reduced to one text.
    done = []
    width = block_bytes
    while True:
        done.append(named.where((F.col("place") == 0) & (F.col("n_bytes") <= width)).select("doc_id", "n_bytes", "name"))
        longer = named.where(F.col("n_bytes") > width)
        if longer.isEmpty():
            break
        pairs = longer.groupBy("doc_id", "n_bytes", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("second"))
        pair_names = pairs.groupBy("place", "n_bytes", "first", "second").agg(F.max("doc_id").alias("name"))
        a, b = pairs.alias("a"), pair_names.alias("b")
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("place", "n_bytes", "first", "second")]
        named = stored(a.join(b, same).select("a.doc_id", "a.place", "a.n_bytes", "b.name"), "pair-names")
        width *= 2
    identities = done[0]
    for more in done[1:]:
        identities = identities.union(more)
    chosen = texts.select("doc_id", F.col("text.n_bytes").alias("n_bytes"), F.col("text.text_sha256").alias("text_sha256"))
    members = identities.join(chosen, ["doc_id", "n_bytes"]).groupBy("doc_id", "text_sha256").agg(F.max("name").alias("name"))
    groups = members.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return members.join(groups, "name").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
