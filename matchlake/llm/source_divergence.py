"""How far the sources of a language differ in their words, by a single-pass inverted index.

1. Every task indexes its texts in memory. When the block is full, its postings leave as runs sorted by
   term, one for each hash shard of the terms.
2. A shard merges its runs with a heap into the frequencies of its terms in every source.
3. A term that neither of two sources has adds the same to their distance each time. The terms that one of
   them has correct that sum, shard by shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import small_batches, stored
from matchlake.llm.word_arrays import n_parts, split_words, text_slices

#: Bytes of the ASCII characters that are no letters.
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
#: A block is full when it holds so many words.
BLOCK_WORDS = 1_000_000
#: Bytes of text whose terms one shard merges.
SHARD_BYTES = 16_000_000
#: Shares are whole numbers of billionths.
SCALE = 1_000_000_000
#: Added to every count, so that a source may lack a term.
EXTRA = 5

_RUN = "shard int, langs array<string>, sources array<string>, terms array<binary>, sizes binary, groups binary, counts binary, docs binary"


def _runs(held: list[tuple[pa.Array, np.ndarray, list[tuple[str, str]]]], n_shards: int) -> Iterator[pa.RecordBatch]:
    """The postings of a full block, sorted by term within each shard."""
    words = pa.concat_arrays([w for w, _, _ in held]).dictionary_encode()
    keys = [key for _, _, own in held for key in own]
    names = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    group = np.fromiter(map(names.__getitem__, keys), np.int64, len(keys))
    first_doc = np.cumsum([0, *(len(own) for _, _, own in held)])
    doc = np.concatenate([owner + first for (_, owner, _), first in zip(held, first_doc, strict=False)])
    terms = words.dictionary
    place = np.empty(len(terms), np.int64)
    place[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
    # One entry for each term of a document, then one for each term of a group.
    in_doc, count = np.unique(doc * len(terms) + place[words.indices.to_numpy()], return_counts=True)
    posting, where = np.unique(in_doc % len(terms) * len(names) + group[in_doc // len(terms)], return_inverse=True)
    counts = np.bincount(where, count).astype(np.int64)
    docs = np.bincount(where).astype(np.int64)
    term, group = np.divmod(posting, len(names))
    terms = terms.take(pc.sort_indices(terms))
    shards = np.fromiter((xxhash.xxh64_intdigest(t) % n_shards for t in terms.to_pylist()), np.int64, len(terms))
    langs, sources = [lang for lang, _ in names], [source for _, source in names]
    order = np.argsort(shards[term], kind="stable")
    cuts = np.searchsorted(shards[term][order], np.arange(n_shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[shard] : cuts[shard + 1]]
        held_terms, sizes = np.unique(term[own], return_counts=True)
        yield pa.record_batch([
            pa.array([shard], pa.int32()), pa.array([langs]), pa.array([sources]), pa.array([terms.take(pa.array(held_terms)).to_pylist()]),
            *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in
              ((sizes, np.int32), (group[own], np.int32), (counts[own], np.int64), (docs[own], np.int64)))],
            names=["shard", "langs", "sources", "terms", "sizes", "groups", "counts", "docs"])


def _merged(runs: pa.Table) -> Iterator[tuple[bytes, dict[tuple[str, str], list[int]]]]:
    """Merge the runs of a shard: every term with its count and number of documents in each group."""
    def postings(i: int, run: dict) -> Iterator[tuple[bytes, int, int, int]]:
        ends = np.cumsum(np.frombuffer(run["sizes"], np.int32)).tolist()
        return zip(run["terms"], repeat(i), [0, *ends], ends, strict=False)

    pylists = runs.to_pylist()
    arrays = [(list(zip(r["langs"], r["sources"], strict=True)), np.frombuffer(r["groups"], np.int32).tolist(),
               np.frombuffer(r["counts"], np.int64).tolist(), np.frombuffer(r["docs"], np.int64).tolist()) for r in pylists]
    merged = heapq.merge(*(postings(i, run) for i, run in enumerate(pylists)))
    for term, parts in groupby(merged, key=lambda part: part[0]):
        found: dict[tuple[str, str], list[int]] = {}
        for _, i, start, end in parts:
            names, groups, counts, docs = arrays[i]
            for at in range(start, end):
                sums = found.setdefault(names[groups[at]], [0, 0])
                sums[0] += counts[at]
                sums[1] += docs[at]
        yield term, found


def term_frequencies(docs: DataFrame, least_docs: int) -> DataFrame:
    """Counts of the terms that at least so many documents of their language have: shard, lang, term, source, n."""
    n_shards = n_parts(docs, SHARD_BYTES)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, np.ndarray, list[tuple[str, str]]]] = []
        size = 0
        for batch in batches:
            for part in text_slices(batch):
                words, owner, _ = split_words(part.column(0), NO_LETTERS)
                held.append((words, owner, list(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True))))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield from _runs(held, n_shards)
                    held, size = [], 0
        if size:
            yield from _runs(held, n_shards)

    def merge(key: tuple, runs: pa.Table) -> pa.Table:
        rows = []
        for term, found in _merged(runs):
            in_lang: dict[str, int] = {}
            for (lang, _), (_, n_docs) in found.items():
                in_lang[lang] = in_lang.get(lang, 0) + n_docs
            name = term.decode("utf-8", "replace")
            rows += [(key[0].as_py(), lang, name, source, n) for (lang, source), (n, _) in found.items() if in_lang[lang] >= least_docs]
        kinds = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "lang", "term", "source", "n"])

    small_batches(docs.sparkSession)
    return docs.select("text", "lang", "source").mapInArrow(index, _RUN).groupBy("shard") \
        .applyInArrow(merge, "shard int, lang string, term string, source string, n long")


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term that occurs n times among ``total``, in billionths and never 0. Exact at every size."""
    top = (n + EXTRA).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", top, (total + n_terms * EXTRA).cast("decimal(20,0)")) + 1


def _corrections(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    """What the terms of either source add to a distance beyond a term that both lack: lang, source, item, more."""
    def correct(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").to_pylist()
        none = sources.column("absent").to_numpy()
        code = {name: i for i, name in enumerate(names)}
        more = np.zeros((len(names), len(names)), np.int64)
        words = terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(words, kind="stable")
        words = words[order]
        source = np.array([code[s] for s in terms.column("source").to_pylist()], np.int64)[order]
        own = terms.column("share").to_numpy()[order]
        lacking = np.abs(none[:, None] - none)
        # Blocks of whole terms keep the table of shares small, whatever the number of sources.
        step = max(1, 4_000_000 // max(1, len(names)))
        for low in range(0, int(words[-1]) + 1 if len(words) else 0, step):
            a, b = np.searchsorted(words, [low, low + step])
            shares = np.tile(none, (min(step, int(words[-1]) + 1 - low), 1))
            has = np.zeros(shares.shape, bool)
            shares[words[a:b] - low, source[a:b]] = own[a:b]
            has[words[a:b] - low, source[a:b]] = True
            for i in range(len(names)):
                rows = has[:, i]
                extra = np.abs(shares[rows, i, None] - shares[rows]) - lacking[i]
                more[i] += extra.sum(axis=0)
                more[:, i] += np.where(has[rows], 0, extra).sum(axis=0)  # their own turn doesn't see these terms
        x, y = np.nonzero(more)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(x), pa.string()), "source": pa.array([names[i] for i in x], pa.string()),
                         "item": pa.array([names[i] for i in y], pa.string()), "more": more[x, y]})

    shards = frequencies.select(F.col("lang").alias("of"), F.col("shard").alias("at")).distinct()
    everywhere = groups.join(shards, F.col("lang") == F.col("of")).select("of", "at", "source", "absent")
    return frequencies.groupBy("lang", "shard").cogroup(everywhere.groupBy("of", "at")) \
        .applyInArrow(correct, "lang string, source string, item string, more long")


def source_divergence(docs: DataFrame, least_docs: int = 30, n_terms: int = 50) -> DataFrame:
    """Compare the words of every source with those of the other sources of its language, and of the language.

    Returns lang, source, part, item, value and rank (from 1, by value, then by item). In part ``pair`` the item
    is another source and the value the sum of the differences in the shares of all kept terms. In part ``term``
    it is one of the ``n_terms`` terms that the source uses more than its language does by most, and the value
    is that difference. Shares are in billionths. Terms are runs of letters, kept if ``least_docs`` rows of the
    language have them.

    Null texts, languages and sources count as empty ones. A source without terms is compared too. Repeated rows
    count each time. Other columns are ignored. No rows give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = stored(term_frequencies(docs, least_docs), "term-frequencies")
    in_lang = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("n_lang")), "language-terms")
    langs = in_lang.groupBy("lang").agg(F.sum("n_lang").alias("lang_total"), F.count("*").alias("kept"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"), "lang_total")
    groups = stored(groups.withColumn("absent", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)), "groups")

    shares = found.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    more = _corrections(shares.select("lang", "shard", "term", "source", "share"), groups.select("lang", "source", "absent")) \
        .groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    pairs = groups.join(others, "lang").where("source <> item").join(more, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                (F.col("kept") * F.abs(F.col("absent") - F.col("other")) + F.coalesce("more", F.lit(0))).alias("value"))
    above = shares.join(in_lang, ["lang", "term"]) \
        .withColumn("value", F.col("share") - share(F.col("n_lang"), F.col("lang_total"), F.col("kept"))).where("value > 0") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    best = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", best).union(above.withColumn("rank", best).where(F.col("rank") <= n_terms))
