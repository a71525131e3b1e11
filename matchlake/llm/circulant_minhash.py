"""Near duplicates by circulant MinHash.

One permutation of all 32-bit numbers scatters the shingles of a text. A second one, circularly shifted by
another step for each coordinate, gives all coordinates of its signature: the least number that it makes
of any shingle. Texts that agree in a whole band of coordinates may be near duplicates.

1. Texts with equal sets of shingles are represented by one of them.
2. Sets that share bands form families. Only the texts of families are read again.
3. A family is compared in blocks of bounded size: sets whose signatures agree often enough, and that aren't
   connected yet, are compared in full. What one block connects isn't compared again: later blocks hold
   only pairs from different components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import as_bytes, map_batches, once_per_worker, stored
from matchlake.llm.components import connected_components
from matchlake.llm.ngram_join import word_ngrams

#: Coordinates of a signature.
COORDINATES = 252
#: At the least similarity that counts, so large a share of pairs may differ in every band.
MISSED = 1e-6
#: The second permutation moves on by so much from one coordinate to the next.
SHIFT = 0x9E3779B1
#: Shingles of a family that one task compares with each other, or with as many others.
BLOCK_SHINGLES = 1_000_000
_AT_ONCE = 128


def _scatter(numbers: np.ndarray, *factors: int) -> np.ndarray:
    """A permutation of the 32-bit numbers: multiplying by an odd factor and folding can both be undone."""
    for factor in factors:
        numbers = numbers ^ (numbers >> np.uint32(16))
        numbers *= np.uint32(factor)
    numbers ^= numbers >> np.uint32(15)
    return numbers


def band_rows(percent: int) -> int:
    """Coordinates of a band: as many as miss few enough similar pairs. Longer bands have fewer chance meetings."""
    return max(r for r in range(1, 13) if r == 1 or (1 - (percent / 100) ** r) ** (COORDINATES // r) <= MISSED)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of 64-bit shingles that isn't empty."""
    first = _scatter((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = (np.arange(COORDINATES, dtype=np.uint64) * np.uint64(SHIFT)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), _AT_ONCE):
        moved = first[start : start + _AT_ONCE, None] + shifts
        np.minimum(least, _scatter(moved, 0x2C1B3C6D, 0x297A2D39).min(axis=0), out=least)
    return least


def least_agreement(percent: int) -> int:
    """Coordinates in which similar sets agree at least, but for one pair in a thousand million."""
    p = percent / 100
    return int(COORDINATES * p - 6 * (COORDINATES * p * (1 - p)) ** 0.5)


def _shingle_sets(docs: DataFrame, n_words: int, rows: int) -> DataFrame:
    """Per row: the size and digest of its set of shingles, and its bands."""
    used = COORDINATES // rows * rows

    def shingles(batch):
        hashes = once_per_worker("word hashes", dict)
        sizes, digests, bands = [], [], []
        for text in as_bytes(batch.column(2)):
            own = word_ngrams(text, n_words, hashes)
            sizes.append(len(own))
            digests.append(xxhash.xxh128_digest(own.tobytes()) if len(own) else None)
            cut = signature(own)[:used].reshape(-1, rows) if len(own) else []
            bands.append([xxhash.xxh64_intdigest(band.tobytes(), i) - 2**63 for i, band in enumerate(cut)])
        return {"doc_id": batch.column(0), "version": batch.column(1), "n_shingles": sizes, "digest": digests, "bands": bands}

    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"), shingles,
                       "doc_id long, version long, n_shingles long, digest binary, bands array<long>")


def similar_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected. Sets of the same group count as linked.

    With ``split``, only pairs between the first so many sets and the rest are compared.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    tokens, code = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(code, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(tokens), bool)
    groups = groups.copy()
    least = least_agreement(percent)
    links = []
    for x in range(split or 1, len(sets)):
        others = np.arange(split or x)
        others = others[(groups[others] != groups[x]) & (100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x]))]
        agree = np.count_nonzero(signatures[others] == signatures[x], axis=1)
        wanted = others[agree >= least][np.argsort(-agree[agree >= least], kind="stable")]
        marks[codes[x]] = True
        for y in wanted.tolist():
            if groups[x] != groups[y]:
                both = int(np.count_nonzero(marks[codes[y]]))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    groups[groups == groups[y]] = groups[x]
                    links.append((x, y))
        marks[codes[x]] = False
    return links


def _links(pairs: DataFrame, percent: int) -> DataFrame:
    """Compare the sets in each pair of blocks (family, a, b): src and dst of the links found."""
    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.drop_duplicates("digest").sort_values(["block", "digest"])
        split = int((table["block"] == table["a"]).sum()) if table["a"].iat[0] != table["b"].iat[0] else 0
        names = table["digest"].to_numpy()
        groups = pd.factorize(table["component"])[0]
        found = []
        if len(names) > 1 and split < len(names):
            found = similar_sets([np.frombuffer(s, np.uint64) for s in table["shingles"]], groups, percent, split)
        return pd.DataFrame({"src": [names[x] for x, _ in found], "dst": [names[y] for _, y in found]}, dtype=object)

    return pairs.groupBy("family", "a", "b").applyInPandas(compare, "src binary, dst binary")


def _blocked(members: DataFrame, parts: list[str]) -> DataFrame:
    """Deal the members of each group of ``parts`` to blocks of bounded size: n_blocks and block."""
    sizes = members.groupBy(*parts).agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    return members.join(sizes, parts).withColumn("block", F.pmod(F.xxhash64("digest"), F.col("n_blocks")).cast("int"))


def _rest(members: DataFrame) -> DataFrame:
    """Pairs of blocks for the families that took several blocks and aren't connected yet.

    The largest component of a family has blocks of its own, which needn't be compared with each other.
    """
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("n_components")) \
        .where("n_components > 1").select("family", F.col("top.component").alias("main"))
    dealt = _blocked(members.drop("block", "n_blocks").join(largest, "family").withColumn("outside", F.col("component") != F.col("main")),
                     ["family", "outside"])
    outside = dealt.where("outside").groupBy("family").agg(F.max("n_blocks").alias("n_outside"))
    # Blocks of the largest component have numbers below 0. Each meets all blocks outside; those meet each other too.
    numbered = dealt.join(outside, "family").withColumn("block", F.when(F.col("outside"), F.col("block")).otherwise(-1 - F.col("block")))
    inner = dealt.where("NOT outside").groupBy("family").agg(F.max("n_blocks").alias("n_main"))
    return numbered.join(inner, "family").withColumn("other", F.explode(F.when(
        F.col("outside"), F.sequence(-F.col("n_main"), F.col("n_outside") - 1)).otherwise(F.sequence(F.lit(0), F.col("n_outside") - 1))))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over similar pairs) and kept (whether that is the row's own). Texts with fewer words than
    ``n_words`` are one shingle. Null, empty and wordless texts have none and stay alone. Repeated rows and
    rows that repeat a doc_id with another text get a row each, every text with its own links. A row without
    a doc_id has no component and is kept. Other columns are ignored.
    """
    rows = stored(_shingle_sets(docs, n_words, band_rows(percent)), "shingle-sets")
    sets = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest", "n_shingles") \
        .agg(F.min(F.struct("doc_id", "version", "bands")).alias("first"))
    sets = stored(sets.select("digest", "n_shingles", "first.*"), "distinct-sets")
    banded = sets.select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(shared, "band").select("digest", "first")) \
        .select(F.col("node").alias("digest"), F.col("component").alias("family"))
    members = _blocked(sets.drop("bands").join(families, "digest").withColumn("component", F.col("digest")), ["family"])
    # The members grow with the corpus, so the plan is the one for a table that can't be broadcast.
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").join(members.hint("merge"), ["doc_id", "version"])

    def full_sets(batch):
        hashes = once_per_worker("word hashes", dict)
        return {"shingles": [word_ngrams(t, n_words, hashes).tobytes() for t in as_bytes(batch.column(0))],
                **{c: batch.column(c) for c in ("digest", "n_shingles", "family", "component", "n_blocks", "block")}}

    whole = map_batches(texts.select("text", "digest", "n_shingles", "family", "component", "n_blocks", "block"), full_sets,
                        "digest binary, n_shingles long, shingles binary, family binary, component binary, n_blocks int, block int")
    whole = stored(whole, "family-sets")
    links = stored(_links(whole.withColumn("a", F.col("block")).withColumn("b", F.col("block")), percent), "links")
    found = connected_components(links)
    several = whole.where("n_blocks > 1")
    if not several.isEmpty():
        renamed = found.select(F.col("node").alias("digest"), F.col("component").alias("linked"))
        several = several.join(renamed, "digest", "left").withColumn("component", F.coalesce("linked", "digest")).drop("linked")
        pairs = _rest(several).withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other"))
        found = connected_components(links.union(_links(pairs, percent)))
    named = sets.join(found, sets.digest == found.node, "left") \
        .select("digest", "doc_id", F.coalesce("component", "digest").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("digest", "component_id")
    result = rows.join(by_set, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
