"""Near duplicates by the Jaccard similarity of word n-grams, with adaptive multi-match prefixes.

If two sets overlap in at least ``a`` tokens, then their prefixes in any common order share ``k``
tokens once they hold all but ``a - k`` tokens each. A longer prefix thus demands more shared tokens.

1. Documents with equal sets are represented by one of them.
2. Each set sends a lengthened prefix (in hash order) to be counted. It needs several tokens there that
   other sets have too; of these, the most frequent are not needed for finding a partner, and are dropped.
   What remains joins sets to families. Passages that many documents share do not join them.
3. In a family, each set lengthens its prefix as far as its estimated cost falls: the postings read, and
   the candidates that can reach the number of shared tokens, each of which is then verified in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, as_bytes, map_batches, once_per_worker, stored
from matchlake.llm.components import connected_components
from matchlake.llm.packed_tokens import repeated_tokens

CACHED_WORDS = 500_000
#: Share of a set by which its prefix is lengthened when tokens are counted, in percent.
EXTRA = 10
#: N-grams of a family that one task compares with each other, or with as many others.
BLOCK_GRAMS = 1_000_000
LONGEST_MATCH = 4
#: What verifying one candidate costs, in postings read.
VERIFY_COST = 20


def word_ngrams(text: bytes | None, n_words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams, A to Z lower-cased.

    Words end at ASCII white space. Fewer words than ``n_words`` are one gram; no words, none.
    ``hashes`` keeps the hashes of words between calls.
    """
    words = (text or b"").translate(ASCII_LOWER).split()
    if len(words) < n_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    for word in set(words).difference(hashes):
        hashes[word] = xxhash.xxh64_intdigest(word)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = np.zeros(len(words) - n_words + 1, np.uint64)
    for i in range(n_words):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[i : i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(grams ^ (grams >> np.uint64(32)))


def _share(n: int, percent: int) -> int:
    """A share of n, rounded up."""
    return -(-n * percent // 100)


def _gram_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: size and digest of its set, and the lengthened prefix in hash order."""
    def grams(batch):
        hashes = once_per_worker("word hashes", dict)
        sizes, digests, prefixes = [], [], []
        for text in as_bytes(batch.column(1)):
            own = word_ngrams(text, n_words, hashes)
            n = len(own)
            sizes.append(n)
            digests.append(xxhash.xxh128_digest(own.tobytes()) if n else None)
            prefixes.append(own[: n - _share(n, percent) + _share(n, EXTRA)].tobytes())
        return {"doc_id": batch.column(0), "n_grams": sizes, "digest": digests, "prefix": prefixes}

    return map_batches(docs.select("doc_id", "text"), grams, "doc_id long, n_grams long, digest binary, prefix binary")


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Join sets that may be similar: set_id and family. Sets without a possible partner are absent."""
    least = F.ceil(F.ceil(F.col("n_grams") * percent / 100) * EXTRA / 100).cast("int")
    n_buckets = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = repeated_tokens(sets.select("set_id", "prefix"), n_buckets).groupBy(F.col("owner").alias("set_id")) \
        .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    # A partner shares at least so many tokens; the rarest of them is never among the last ones of the list.
    needed = shared.join(sets.select("set_id", "n_grams"), "set_id").where(F.size("tokens") >= least) \
        .select("set_id", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - least + 1)).alias("t")) \
        .select("set_id", "t.token")
    needed = stored(needed, "prefix-tokens")
    first = needed.groupBy("token").agg(F.min("set_id").alias("first"))
    return connected_components(needed.join(first, "token").select("set_id", "first")) \
        .select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def similar_pairs(sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected.

    With ``split``, only pairs between the first so many sets and the rest are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, code, n_sets = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(n_sets, kind="stable")] = np.arange(len(tokens))  # rare tokens first
    code = rank[code]
    n_sets = np.sort(n_sets, kind="stable")
    order = np.lexsort((code, owner))
    code = code[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(code)) - starts[owner]
    postings = np.argsort(code, kind="stable")
    ends = np.concatenate([[0], np.cumsum(n_sets)])
    mark = np.zeros(len(tokens), bool)
    base = sizes - (sizes * percent + 99) // 100
    group = np.arange(len(sets))
    links = []
    for x in range(len(sets)):
        own = code[starts[x] : starts[x + 1]]
        read = np.cumsum(n_sets[own[: base[x] + LONGEST_MATCH]])
        choices = [(read[min(base[x] + k, len(own)) - 1] * (1 + VERIFY_COST / k), k) for k in range(1, LONGEST_MATCH + 1)]
        k = min(min(choices)[1], _share(len(own), percent))
        prefix = own[: base[x] + k]
        found = np.concatenate([postings[ends[t] : ends[t + 1]] for t in prefix])
        found = found[place[found] < base[owner[found]] + k]
        matches = np.bincount(owner[found], minlength=len(sets))
        need = np.minimum(k, (sizes * percent + 99) // 100)
        wanted = (matches >= need) & (group != group[x])
        if split:
            wanted &= (np.arange(len(sets)) < split) != (x < split)
        mark[own] = True
        for y in np.flatnonzero(wanted).tolist():
            if group[x] != group[y]:
                both = int(np.count_nonzero(mark[code[starts[y] : starts[y + 1]]]))
                if 100 * both >= percent * (len(own) + int(sizes[y]) - both):
                    group[group == group[y]] = group[x]
                    links.append((x, y))
        mark[own] = False
    return links


def similar_groups(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that
    can be reached over similar pairs. Null, empty and wordless texts have no n-grams and stay alone.
    Rows that repeat a doc_id get a row each. Rows without a doc_id keep a null component. Other
    columns are ignored.

    Families larger than a block are compared block by block in separate tasks.
    """
    grams = stored(_gram_sets(docs, n_words, percent), "gram-sets")
    filled = grams.where("n_grams > 0 AND doc_id IS NOT NULL")
    sets = stored(filled.groupBy("digest", "n_grams").agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
                  .select(F.col("first.doc_id").alias("set_id"), "n_grams", "digest", "first.prefix"), "distinct-sets")
    families = stored(_families(sets, percent), "families")
    sizes = families.join(sets.select("set_id", "n_grams"), "set_id").groupBy("family") \
        .agg(F.ceil(F.sum("n_grams") / BLOCK_GRAMS).cast("int").alias("n_blocks"))
    members = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int"))
    # The members grow with the corpus, so the plan is the one for a table that can't be broadcast.
    texts = docs.select(F.col("doc_id").alias("set_id"), "text").join(members.hint("merge"), "set_id") \
        .select("set_id", "text", "family", "n_blocks", "block")

    def full_sets(batch):
        hashes = once_per_worker("word hashes", dict)
        return {"set_id": batch.column(0), "grams": [word_ngrams(t, n_words, hashes).tobytes() for t in as_bytes(batch.column(1))],
                **{c: batch.column(c) for c in ("family", "n_blocks", "block")}}

    whole = map_batches(texts, full_sets, "set_id long, grams binary, family long, n_blocks int, block int")
    pairs = whole.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))) \
        .select("family", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "set_id", "grams")

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.drop_duplicates("set_id").sort_values(["block", "set_id"])
        split = int((table["block"] == table["a"]).sum()) if table["a"].iat[0] != table["b"].iat[0] else 0
        ids = table["set_id"].to_numpy()
        links = similar_pairs([np.frombuffer(g, np.uint64) for g in table["grams"]], percent, split) if len(ids) > 1 else []
        return pd.DataFrame({"src": [ids[x] for x, _ in links], "dst": [ids[y] for _, y in links]}, dtype="int64")

    links = pairs.groupBy("family", "a", "b").applyInPandas(compare, "src long, dst long")
    found = connected_components(links)
    by_digest = sets.join(found, sets.set_id == found.node, "left") \
        .select("digest", "n_grams", F.coalesce("component", "set_id").alias("component_id"))
    return grams.join(by_digest, ["digest", "n_grams"], "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
