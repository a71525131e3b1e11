"""Repeated passages, found with a logarithmic family of suffix arrays.

Every string of the wanted length has one landmark: the k-gram in it with the smallest hash. It depends
on the string alone, so equal strings have equal landmarks at equal places. Texts are therefore cut into
segments, one for each landmark, with all strings that it belongs to, and only segments whose landmark
occurs elsewhere are compared, landmark by landmark.

The segments of a landmark arrive in batches. Each batch gets a suffix array, which is scanned against
the existing ones for strings that both have; arrays of like size are merged, so that there are never
more than a logarithmic number of them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import as_bytes, map_batches, small_batches, stored
from matchlake.llm.packed_tokens import repeated_tokens, token_names

LENGTH = 400
#: Texts are read in pieces with so many starting points.
PIECE = 1 << 16
BATCH_SUFFIXES = 50_000
#: Rows of segments that one landmark may bring to a task. The strings of others are compared by digest.
MOST_SEGMENTS = 1000
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.cumprod(out, dtype=np.uint64)


class Landmarks:
    """Finds the landmark of every string of ``length`` bytes in a text."""

    def __init__(self, length: int = LENGTH):
        self.length, self.k = length, max(1, length // 2)
        self.up, self.down = _powers(_STEP, PIECE + length), _powers(_UNSTEP, PIECE + length)

    def segments(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Landmark hash, first and last starting point of each run of strings with the same landmark."""
        found = [self._piece(text, start) for start in range(0, len(text) - self.length + 1, PIECE)]
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _piece(self, text: bytes, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.frombuffer(text, np.uint8)[start : start + PIECE + self.length - 1].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * self.up[: len(x)], dtype=np.uint64)])
        h = (sums[self.k :] - sums[: -self.k]) * self.down[: len(x) - self.k + 1]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        # The place in the low bits makes the first of equal hashes the smallest.
        least = (h & ~np.uint64(0x3FFFF)) | np.arange(len(h), dtype=np.uint64)
        width, span = 1, self.length - self.k + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0x3FFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        return h[place[first]], first + start, np.append(first[1:], len(place)) - 1 + start


class SuffixFamily:
    """Suffix arrays of segments, of geometrically growing sizes, which note the strings that repeat."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.segments: list[bytes] = []
        self.repeated: list[bytearray] = []
        self.levels: list[list[tuple[int, int]]] = []

    def _string(self, suffix: tuple[int, int]) -> bytes:
        return self.segments[suffix[0]][suffix[1] : suffix[1] + self.length]

    def _note(self, *suffixes: tuple[int, int]) -> None:
        for segment, start in suffixes:
            self.repeated[segment][start] = 1

    def _distinct(self, ordered: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
        """Keep one suffix of each string, and note those that have others beside them."""
        out: list[tuple[int, int]] = []
        last = None
        for suffix in ordered:
            string = self._string(suffix)
            if string == last:
                self._note(suffix, out[-1])
            else:
                out.append(suffix)
                last = string
        return out

    def add(self, batch: list[bytes]) -> None:
        """Take in a batch of segments, each at least one string long."""
        first = len(self.segments)
        self.segments += batch
        self.repeated += [bytearray(len(s) - self.length + 1) for s in batch]
        new = [(i, k) for i in range(first, len(self.segments)) for k in range(len(self.repeated[i]))]
        own = self._distinct(sorted(new, key=self._string))
        for level in self.levels:
            at = 0
            for suffix in own:
                string = self._string(suffix)
                at = bisect_left(level, string, at, key=self._string)
                if at == len(level):
                    break
                if self._string(level[at]) == string:
                    self._note(suffix, level[at])
        while self.levels and len(self.levels[-1]) <= 2 * len(own):
            own = self._distinct(merge(self.levels.pop(), own, key=self._string))
        self.levels.append(own)


def _repeated_runs(segments: dict[bytes, int], length: int) -> Iterator[tuple[bytes, int, int]]:
    """Runs of repeated strings in the distinct segments of a landmark, given with their numbers of occurrences."""
    if len(segments) == 1:
        # Nothing to compare with: its strings repeat if the whole segment does.
        for segment, n in segments.items():
            if n > 1:
                yield segment, 0, len(segment)
        return
    family, batch, size = SuffixFamily(length), [], 0
    for segment in segments:
        batch.append(segment)
        size += len(segment) - length + 1
        if size >= BATCH_SUFFIXES:
            family.add(batch)
            batch, size = [], 0
    if batch:
        family.add(batch)
    for segment, repeated in zip(family.segments, family.repeated, strict=True):
        if segments[segment] > 1:
            yield segment, 0, len(segment)
            continue
        marks = np.diff(np.frombuffer(bytes(repeated), np.int8), prepend=0, append=0)
        for start, end in zip(np.flatnonzero(marks == 1).tolist(), np.flatnonzero(marks == -1).tolist(), strict=True):
            yield segment, start, end - 1 + length


def by_crowding(segments: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The segments of landmarks that have up to ``most`` rows, and all others."""
    crowded = F.broadcast(segments.groupBy("landmark").count().where(F.col("count") > most))
    return segments.join(crowded, "landmark", "left_anti"), segments.join(crowded, "landmark", "left_semi")


def _equal_strings(segments: DataFrame, length: int) -> DataFrame:
    """Every string in the segments that occurs more than once in them, as a span: doc_id, start and end."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, ids, starts in zip(*(batch.column(c).to_pylist() for c in ("segment", "doc_ids", "starts")), strict=True):
                own = [xxhash.xxh128_digest(segment[k : k + length]) for k in range(len(segment) - length + 1)]
                for first in range(0, len(ids), 1000):
                    some = np.array(starts[first : first + 1000], np.int64)
                    yield pa.record_batch({"digest": pa.array(own * len(some), pa.binary()),
                                           "doc_id": np.repeat(np.array(ids[first : first + 1000], np.int64), len(own)),
                                           "start": (some[:, None] + np.arange(len(own))).ravel()})

    found = segments.mapInArrow(strings, "digest binary, doc_id long, start long")
    # Stored, so that Spark can split the join where very many texts have the same string.
    several = stored(found.groupBy("digest").count().where("count > 1").select("digest"), "repeated-strings")
    return found.join(several.hint("merge"), "digest", "left_semi").select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Spans of text covered by strings of ``length`` bytes that start anywhere else too: doc_id, start and end.

    Spans of a document may overlap.
    """
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def landmarks(batch):
        finder = Landmarks(length)
        return {"doc_id": batch.column(0), "hashes": [finder.segments(t or b"")[0].tobytes() for t in as_bytes(batch.column(1))]}

    own = repeated_tokens(map_batches(docs, landmarks, "doc_id long, hashes binary"), n_buckets)
    wanted = own.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_set("token").alias("tokens"))

    def cut(batch):
        finder = Landmarks(length)
        found: dict[tuple[int, bytes], tuple[list[int], list[int]]] = {}
        for doc_id, text, tokens in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2), strict=True):
            hashes, first, last = finder.segments(text or b"")
            picked = np.isin(token_names(hashes, n_buckets), tokens.values.to_numpy())
            for h, a, b in zip(hashes[picked].tolist(), first[picked].tolist(), last[picked].tolist(), strict=True):
                docs_, starts = found.setdefault((h, text[a : b + length]), ([], []))
                docs_.append(doc_id)
                starts.append(a)
        return {"landmark": np.array([h for h, _ in found], np.uint64).astype(np.int64), "segment": [s for _, s in found],
                "doc_ids": [x for x, _ in found.values()], "starts": [x for _, x in found.values()]}

    segments = map_batches(docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "tokens"), cut,
                           "landmark long, segment binary, doc_ids array<long>, starts array<long>")
    few, crowded = by_crowding(stored(segments, "segments"), most_segments)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmark, held = None, {}
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for own, segment, ids, starts in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if own != landmark:
                    out += spans(held)
                    landmark, held = own, {}
                held.setdefault(segment, []).append((ids, starts))
            yield as_batch(out)
        yield as_batch(spans(held))

    def spans(held: dict[bytes, list[tuple[list[int], list[int]]]]) -> list[tuple[int, int, int]]:
        counts = {s: sum(len(ids) for ids, _ in x) for s, x in held.items()}
        return [(doc_id, at + start, at + end) for segment, start, end in _repeated_runs(counts, length)
                for ids, starts in held[segment] for doc_id, at in zip(ids, starts, strict=True)]

    def as_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        table = np.array(rows, np.int64).reshape(-1, 3)
        return pa.record_batch({"doc_id": table[:, 0], "start": table[:, 1], "end": table[:, 2]})

    return few.repartition("landmark").sortWithinPartitions("landmark").mapInArrow(compare, "doc_id long, start long, end long") \
        .union(_equal_strings(crowded, length))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    All occurrences go, the first one included, and strings are judged on the texts as they are given.
    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and removed (the runs, as byte offsets). Null counts as empty; rows without a doc_id have
    nothing removed and do not count as occurrences. Rows that repeat a doc_id repeat each other's text
    only where it is equal, and each loses what any of them would. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    spans = stored(repeated_spans(docs.where("doc_id IS NOT NULL"), length), "repeated-spans")
    by_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batch):
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "removed": []}
        for text, spans_ in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            text, runs = text or b"", []
            for span in spans_ or []:
                start, end = span["start"], min(span["end"], len(text))
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                elif start < end:
                    runs.append({"start": start, "end": end})
            kept, at = hashlib.sha256(), 0
            for run in runs:
                kept.update(text[at : run["start"]])
                at = run["end"]
            kept.update(text[at:])
            out["n_bytes"].append(len(text))
            out["n_removed"].append(sum(r["end"] - r["start"] for r in runs))
            out["n_spans"].append(len(runs))
            out["kept_sha256"].append(kept.hexdigest())
            out["removed"].append(runs)
        return {"doc_id": batch.column(0), **out}

    return map_batches(docs.join(by_doc.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans"), remove,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                       "removed array<struct<start: long, end: long>>")
