"""Sharding along a Hilbert curve.

Several metadata dimensions are quantised to a grid, documents are sorted by the index of their cell
on the Hilbert curve through it, and the sorted rows are cut into runs. Neighbours on the curve are
neighbours in every dimension, so each shard covers a compact box and a reader that filters on any of
the dimensions can skip most shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Index on the Hilbert curve of grid cells, given as an array of rows by dimensions."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    # From the coarsest level down, turn each sub-cube to the way the curve runs through it.
    for level in range(bits - 1, 0, -1):
        q, below = 1 << level, (1 << level) - 1
        for i in range(n):
            upper = (x[i] & q) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def size_class(size: Column, bits: int = BITS) -> Column:
    """A size on a logarithmic grid: two steps for each doubling."""
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double")) * 2 - 8), F.lit((1 << bits) - 1))


def name_class(name: Column, bits: int = BITS) -> Column:
    """A grid place for a name: its hash, or 0 for null."""
    return F.coalesce(F.pmod(F.xxhash64(name), F.lit(1 << bits)), F.lit(0))


def hilbert_shards(docs: DataFrame, dimensions: Sequence[Column], n_shards: int, bits: int = BITS) -> DataFrame:
    """Deal documents to shards along the Hilbert curve; shard sizes differ by one row at most.

    ``dimensions`` are expressions over ``docs`` that give a place on a grid of ``2 ** bits`` steps
    (others are clipped, null is 0). Returns one row per row of ``docs``: doc_id, size (UTF-8 bytes of
    the text plus 1, null as empty), text_crc32, cell (index on the curve), shard, and slot, which
    counts from 0 in each shard. Within a cell, rows with equal texts follow each other.

    Ranks come from a range sort and the row counts of its partitions. The sort key ends with doc_id,
    so a cell or text that many rows share is spread over several tasks.
    """
    @F.pandas_udf("long")
    def curve(cells: pd.Series) -> pd.Series:
        grid = np.clip(np.stack(cells.to_numpy()), 0, (1 << bits) - 1) if len(cells) else np.zeros((0, 1), np.int64)
        return pd.Series(hilbert_index(grid, bits))

    text = F.coalesce(F.col("text"), F.lit(""))
    places = F.array(*[F.coalesce(d.cast("long"), F.lit(0).cast("long")) for d in dimensions])
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), places.alias("places"))
    rows = stored(rows.withColumn("cell", curve("places")).drop("places"), "curve-cells")
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n_ranges, "cell", "text_crc32", "doc_id") \
        .sortWithinPartitions("cell", "text_crc32", "doc_id", "size") \
        .withColumn("position", F.monotonically_increasing_id())
    # The upper bits of the position are the partition, the lower 33 the row in it.
    ordered = stored(ordered.select("*", F.shiftright("position", 33).alias("range"),
                                    F.col("position").bitwiseAND((1 << 33) - 1).alias("row")), "curve-order")
    counts = {r["range"]: r["count"] for r in ordered.groupBy("range").count().collect()}
    total, before, offsets = sum(counts.values()), 0, []
    for k in sorted(counts):
        offsets.append((k, before))
        before += counts[k]
    starts = docs.sparkSession.createDataFrame(offsets, "range long, before long")
    # Shard s starts at the first rank r with r * n_shards >= s * total.
    return ordered.join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + F.col("row")) \
        .withColumn("shard", F.expr(f"(rank * {n_shards}L) div {max(total, 1)}L")) \
        .withColumn("slot", F.expr(f"rank - (shard * {total}L + {n_shards - 1}L) div {n_shards}L")) \
        .select("doc_id", "size", "text_crc32", "cell", F.col("shard").cast("int").alias("shard"), "slot")
