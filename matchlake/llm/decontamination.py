"""Benchmark decontamination with one Aho-Corasick automaton over all test passages."""

from __future__ import annotations

import uuid

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, UPPER, as_bytes, map_batches, once_per_worker, stored

WINDOW_WORDS = 10
#: Bytes of benchmark text that one automaton takes; a larger benchmark is scanned in several parts.
AUTOMATON_BYTES = 4_000_000

_GAPS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: A to Z in lower case; every ASCII character that is neither letter nor digit becomes a space.
WORDS_ONLY = bytes(32 if b in _GAPS else ASCII_LOWER[b] for b in range(256))
assert not set(UPPER) & set(_GAPS)


def item_windows(text: bytes | None, window_words: int = WINDOW_WORDS) -> list[tuple[bytes, int]]:
    """The windows of a benchmark item: each run of so many words, or all words if there are fewer."""
    words = (text or b"").translate(WORDS_ONLY).split()
    n = min(window_words, len(words))
    return [(b" ".join(words[i : i + n]), n) for i in range(len(words) - n + 1)] if n else []


def _automaton(items: list[tuple[int, bytes]], window_words: int) -> ahocorasick.Automaton:
    owners: dict[bytes, tuple[int, set[int]]] = {}
    for item_id, text in items:
        for window, n in item_windows(text, window_words):
            owners.setdefault(window, (n, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, (n, ids) in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (n, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _scan(docs: DataFrame, items: list[tuple[int, bytes]], window_words: int) -> DataFrame:
    """Per document (row and text): its number of words, the items found, and the words hit with their byte offsets."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    key = uuid.uuid4().hex

    def scan(batch):
        automaton = once_per_worker(key, lambda: _automaton(shared.value, window_words))
        out = {"n_words": [], "items": [], "hits": []}
        for text in as_bytes(batch.column(1)):
            clean = (text or b"").translate(WORDS_ONLY)
            words = clean.split()
            found, spans = set(), []
            if len(automaton) and words:
                line = f" {b' '.join(words).decode('latin-1')} "
                matches = list(automaton.iter(line))
                if matches:
                    # The number of spaces up to a match's last character is the index after its last word.
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                    ends = np.searchsorted(spaces, [m[0] for m in matches])
                    for end, (_, (n, ids)) in zip(ends.tolist(), matches, strict=True):
                        spans.append((end - n, end))
                        found.update(ids)
            out["n_words"].append(len(words))
            out["items"].append(sorted(found))
            out["hits"].append(_original_offsets(clean, spans))
        return {"row": batch.column(0), **out}

    return map_batches(docs.select("row", "text"), scan,
                       "row long, n_words long, items array<long>, "
                       "hits array<struct<word: int, start: int, end: int>>")


def _original_offsets(clean: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Each word inside a span, with where it starts and ends in the text's own bytes."""
    if not spans:
        return []
    inside = np.frombuffer(b" " + clean + b" ", np.uint8) != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    steps = np.zeros(len(starts) + 1, np.int64)
    for first, last in spans:
        steps[first] += 1
        steps[last] -= 1
    return [{"word": int(w), "start": int(starts[w]), "end": int(ends[w])} for w in np.flatnonzero(np.cumsum(steps[:-1]))]


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Find benchmark passages in documents.

    Words are runs of letters, digits and non-ASCII characters, A to Z lower-cased. Returns one row
    per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items (ids found)
    and hits (the hit words with byte offsets into the original text). Null texts have no words and
    are clean. Items without an id or without words match nothing; a repeated item counts once. Other
    columns are ignored.

    The benchmark's size is measured first. One automaton holds up to ``automaton_bytes`` of it; a
    larger benchmark is cut by hash into parts of that size, each scanned in its own pass.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")) \
        .where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // automaton_bytes
    texts = docs.select(F.col("doc_id").alias("row"), "text")
    if parts > 1:
        # What the parts find is brought together by a key that no two rows share.
        keyed = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "keyed-texts")
        texts = keyed.select("row", "text")
    scanned = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _scan(texts, [(r.item_id, bytes(r.text)) for r in own.collect()], window_words)
        scanned = found if scanned is None else scanned.union(found)
    if parts > 1:
        scanned = scanned.groupBy("row", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits")).join(keyed.select("row", "doc_id"), "row")
    else:
        scanned = scanned.withColumnRenamed("row", "doc_id")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "items", "hits")
