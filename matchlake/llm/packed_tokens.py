"""Counting hashed tokens of many owners in packed form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.common import map_batches


def token_names(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Names of 64-bit tokens: their bucket, then their low four bytes."""
    bucket = (tokens >> np.uint64(32)) % np.uint64(1 << 24) % np.uint64(n_buckets)
    return ((bucket << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))).astype(np.int64)


def repeated_tokens(owners: DataFrame, n_buckets: int) -> DataFrame:
    """Tokens that occur more than once: owner, token (its name) and n, the number of occurrences.

    ``owners`` has two columns: a long id and its tokens, packed as 64-bit hashes. They travel packed too,
    one row for each batch and bucket, as four bytes and their owner's id. Two tokens share a name by
    rare chance only; callers use the result to find candidates.
    """

    def pack(batch):
        tokens = [np.frombuffer(p, np.uint64) for p in batch.column(1).to_pylist()]
        ids = np.repeat(batch.column(0).to_numpy(), [len(t) for t in tokens])
        flat = np.concatenate(tokens)
        names = token_names(flat, n_buckets)
        bucket = names >> 32
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        used = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
        low = names.astype(np.uint32)
        parts = [order[cuts[b] : cuts[b + 1]] for b in used]
        return {"bucket": used, "tokens": [low[p].tobytes() for p in parts], "ids": [ids[p].tobytes() for p in parts]}

    def count(key: tuple, table: pa.Table) -> pa.Table:
        tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32)
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
        order = np.argsort(tokens, kind="stable")
        tokens, ids = tokens[order], ids[order]
        starts = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
        n = np.diff([*starts, len(tokens)])
        n = np.repeat(n, n)
        several = n > 1
        token = (np.int64(key[0].as_py()) << 32) | tokens[several].astype(np.int64)
        return pa.table({"owner": ids[several], "token": token, "n": n[several].astype(np.int64)})

    packed = map_batches(owners, pack, "bucket int, tokens binary, ids binary")
    return packed.groupBy("bucket").applyInArrow(count, "owner long, token long, n long")
