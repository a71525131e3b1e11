"""Phrases whose words keep together, counted with weighted acyclic automata.

An automaton holds phrases as paths: one level of arcs for the language, then one for each word. Every arc
carries how often the phrase that ends there occurs.

1. A phrase is as rare as its rarest part at least. So single words are counted first, then pairs of frequent words,
   then longer phrases of frequent pairs. Bit maps of fixed size tell tasks which words and pairs are frequent; where
   two share a bit, a rare one is counted too, and dropped later.
2. Each task sorts the phrases of a shard of texts level by level, and cuts the automaton that results into
   prefix ranges, by the hash of language and first two words.
3. The automata of a range are united and their counts summed. Phrases that go on from rare ones are left out,
   as they are rare too.
4. The parts that a phrase can be cut into lie in other ranges. They form automata of their own, whose
   composition with the counts gives the count of every part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import small_batches, stored
from matchlake.llm.word_arrays import n_parts, split_words, text_slices

GAPS = b"\t "
BREAKS = b".,;:!?\n\v\f\r"
LONGEST = 4
#: Words of a shard. Three word numbers below it fit into one 64-bit integer.
SHARD_WORDS = 1_000_000
#: Bytes of text whose phrases one prefix range holds.
RANGE_BYTES = 16_000_000
SCALE = 2_000_000
#: Bits of a map of frequent words or pairs, a power of two.
MAP_BITS = 1 << 26


class Level(NamedTuple):
    """Arcs of an automaton, sorted: the state that each leaves (an arc of the level above), its label and its count."""

    above: np.ndarray
    label: np.ndarray
    count: np.ndarray


def united(above: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[Level, np.ndarray]:
    """Unite equal arcs and sum their counts. Also tells where each of the given arcs went."""
    width = int(label.max(initial=0)) + 1
    keys, first, went = np.unique(above * width + label, return_index=True, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, went, count)
    return Level(above[first], label[first], sums), went


def automaton(labels: list[np.ndarray], counts: list[np.ndarray]) -> list[Level]:
    """Unite paths. Each has a label for every level, below 0 once it has ended, and a count for every level."""
    levels = []
    at = np.zeros(len(labels[0]), np.int64)
    alive = np.arange(len(labels[0]))
    for label, count in zip(labels, counts, strict=True):
        alive = alive[label[alive] >= 0]
        level, went = united(at[alive], label[alive], count[alive])
        at[alive] = went
        levels.append(level)
    return levels


def composed(one: list[Level], other: list[Level]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Follow two automata with the same labels together: for each level, the arcs of both that the same path ends with."""
    both = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    for a, b in zip(one, other, strict=True):
        width = int(max(a.label.max(initial=0), b.label.max(initial=0))) + 1
        keys = []
        for level, states in ((a, both[-1][0]), (b, both[-1][1])):
            pair = np.full(int(max(level.above.max(initial=0), states.max(initial=0))) + 1, -1)
            pair[states] = np.arange(len(states))
            keys.append(np.where(pair[level.above] < 0, -1 - np.arange(len(level.above)) * 2 - (level is b), pair[level.above] * width + level.label))
        _, x, y = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        both.append((x, y))
    return both[1:]


def _narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _wide(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(1, n)}") if packed else np.zeros(0, np.uint8)


#: Words, the text and the piece of each, and the language of each text.
Shard = tuple[pa.Array, np.ndarray, np.ndarray, list[str]]
_PIECE = "range int, langs array<string>, letters binary, sizes binary, arcs array<int>, above binary, label binary, count binary"


def _encoded(held: list[Shard]) -> tuple[pa.Array, np.ndarray, dict[str, int], np.ndarray, np.ndarray]:
    """The words of a shard: distinct ones, and for each word its number, the languages, its language and its piece."""
    words = pa.concat_arrays([w for w, *_ in held]).dictionary_encode()
    names = {lang: i for i, lang in enumerate(dict.fromkeys(lang for *_, langs in held for lang in langs))}
    lang = np.concatenate([np.array([names[x] for x in langs], np.int64)[owner] for _, owner, _, langs in held])
    ends = np.cumsum([0, *(int(piece[-1]) + 1 if len(piece) else 0 for _, _, piece, _ in held)])
    piece = np.concatenate([piece + end for (_, _, piece, _), end in zip(held, ends, strict=False)])
    return words.dictionary, words.indices.to_numpy().astype(np.int64), names, lang, piece


def _word_counts(held: list[Shard]) -> Iterator[pa.RecordBatch]:
    """How often each language of a shard has each word, and all words, as the empty one."""
    terms, word, names, lang, _ = _encoded(held)
    found, n = np.unique(lang * len(terms) + word, return_counts=True)
    langs = pa.array(names, pa.string())
    own, term = np.divmod(found, len(terms))
    totals = np.bincount(lang, minlength=len(names))
    yield pa.record_batch([pa.concat_arrays([langs.take(pa.array(own)), langs]),
                           pa.concat_arrays([terms.take(pa.array(term)), pa.array([b""] * len(names), pa.binary())]),
                           pa.array(np.append(n, totals))], names=["lang", "word", "n"])


def _phrase_codes(langs: list[str], phrases: list[str]) -> np.ndarray:
    """A hash of each word or pair of words."""
    own = _hashes([x.encode() for x in langs])
    words = [p.encode().split(b" ") for p in phrases]
    first, last = (_codes(own, _hashes([w[i] for w in words])) for i in (0, -1))
    return np.where([len(w) > 1 for w in words], _codes(first, last), first)


def _in_map(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (codes % np.uint64(MAP_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _hashes(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


def _codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    code = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return code ^ (code >> np.uint64(32))


def _pieces(held: list[Shard], n_ranges: int, words: np.ndarray, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The automaton of a shard, cut into prefix ranges. It has pairs of words, or with a map of ``pairs``, longer phrases."""
    terms, word, names, lang, piece = _encoded(held)
    code = _codes(_hashes([x.encode() for x in names])[lang], _hashes(terms.to_pylist())[word])
    known = _in_map(code, words)
    # Words are in one run if they are in one piece without a rare word between them.
    run = (piece + np.cumsum(~known))[known]
    word, lang, code = word[known], lang[known], code[known]
    if pairs is not None and len(run):
        run = run + np.cumsum(np.append(False, ~_in_map(_codes(code[:-1], code[1:]), pairs)))
    shortest, longest = (2, 2) if pairs is None else (3, LONGEST)
    follows = np.full((LONGEST, len(word)), -1)
    for i in range(longest):
        same = run[i:] == run[: len(run) - i]
        follows[i, : len(same)][same] = word[i:][same]
    starts = np.flatnonzero(follows[shortest - 1] >= 0)
    if not len(starts):
        return
    ranges = (_codes(code[starts], code[starts + 1]) % np.uint64(n_ranges)).astype(np.int64)
    once = np.ones(len(starts), np.int64)
    levels = automaton([ranges * len(names) + lang[starts], *follows[:, starts]], [once] * (LONGEST + 1))
    cuts = np.searchsorted(levels[0].label // len(names), np.arange(n_ranges + 1))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        low, high = int(cuts[i]), int(cuts[i + 1])
        own, below = [], 0
        for level in levels:
            own.append(Level(level.above[low:high] - below, level.label[low:high], level.count[low:high]))
            below = low
            if level is not levels[-1]:
                low, high = np.searchsorted(levels[len(own)].above, [low, high]).tolist()
        own[0] = Level(own[0].above, own[0].label % len(names), own[0].count)
        used, local = np.unique(np.concatenate([x.label for x in own[1:]]), return_inverse=True)
        text = terms.take(pa.array(used)).to_pylist()
        above = np.concatenate([np.diff(x.above, prepend=0) for x in own])
        yield pa.record_batch([
            pa.array([i], pa.int32()), pa.array([list(names)]), pa.array([b"".join(text)], pa.binary()),
            pa.array([np.fromiter(map(len, text), np.int32, len(text)).tobytes()], pa.binary()), pa.array([[len(x.label) for x in own]], pa.list_(pa.int32())),
            *(pa.array([_narrow(x)], pa.binary()) for x in
              (above, np.concatenate([own[0].label, local]), np.concatenate([x.count for x in own])))],
            names=["range", "langs", "letters", "sizes", "arcs", "above", "label", "count"])


def _sum_range(pieces: pa.Table, least: int, shortest: int) -> pa.Table:
    """Unite the automata of one prefix range: lang, phrase, n_words and n of the frequent phrases, from a length on."""
    found: list[tuple[str, str, int, int]] = []
    rows = pieces.to_pylist()
    names = {lang: i for i, lang in enumerate(dict.fromkeys(lang for r in rows for lang in r["langs"]))}
    words = pa.chunked_array([
        pa.Array.from_buffers(pa.binary(), len(r["sizes"]) // 4, [None, pa.py_buffer(np.cumsum(np.append(0, np.frombuffer(r["sizes"], np.int32))).astype(np.int32)),
                                                                  pa.py_buffer(r["letters"])]) for r in rows]).combine_chunks().dictionary_encode()
    codes = np.split(words.indices.to_numpy().astype(np.int64), np.cumsum([len(r["sizes"]) // 4 for r in rows])[:-1])
    cuts = [np.cumsum([0, *r["arcs"]]) for r in rows]
    above, label, count = ([_wide(r[c], sum(r["arcs"])) for r in rows] for c in ("above", "label", "count"))
    went = [np.zeros(1, np.int64)] * len(rows)
    phrases: dict[int, tuple[str, str]] = {0: ("", "")}
    for depth in range(LONGEST + 1):
        parts = [slice(c[depth], c[depth + 1]) for c in cuts]
        coded = [np.array([names[x] for x in r["langs"]], np.int64) if depth == 0 else code for r, code in zip(rows, codes, strict=True)]
        from_ = np.concatenate([w[np.cumsum(a[p], dtype=np.int64)] for w, a, p in zip(went, above, parts, strict=True)])
        arcs = np.concatenate([c[x[p]] for c, x, p in zip(coded, label, parts, strict=True)])
        counts = np.concatenate([n[p] for n, p in zip(count, parts, strict=True)]).astype(np.int64)
        kept = from_ >= 0
        level, to = united(from_[kept], arcs[kept], counts[kept])
        # The phrases that start with a word lie in several ranges, those that start with two words in one.
        lives = level.count >= least if depth > 1 else np.ones(len(level.count), bool)
        state = np.full(len(from_), -1)
        state[kept] = np.where(lives[to], to, -1)
        went = np.split(state, np.cumsum([p.stop - p.start for p in parts])[:-1])
        texts = list(names) if depth == 0 else words.dictionary
        own: dict[int, tuple[str, str]] = {}
        for i in np.flatnonzero(lives).tolist():
            lang, phrase = phrases[int(level.above[i])]
            text = texts[int(level.label[i])]
            own[i] = (text, "") if depth == 0 else (lang, f"{phrase} {text.as_py().decode('utf-8', 'replace')}".lstrip(" "))
            if depth >= shortest:
                found.append((*own[i], depth, int(level.count[i])))
        phrases = own
    kinds = {"lang": pa.string(), "phrase": pa.string(), "n_words": pa.int32(), "n": pa.int64()}
    columns = list(zip(*found, strict=True)) if found else [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _by_shard(batches: Iterator[pa.RecordBatch], use: Callable[[list[Shard]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Split texts (text and lang) into words, and use them shard by shard."""
    held: list[Shard] = []
    size = 0
    for batch in batches:
        for part in text_slices(batch):
            split = split_words(part.column(0), GAPS, BREAKS)
            if size and size + len(split[0]) > SHARD_WORDS:
                yield from use(held)
                held, size = [], 0
            held.append((*split, part.column(1).to_pylist()))
            size += len(split[0])
    if size:
        yield from use(held)


def frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """Words that occur often enough in their language: lang, phrase, n_words and n. The empty one counts all words."""
    counts = docs.select("text", "lang").mapInArrow(lambda batches: _by_shard(batches, _word_counts), "lang string, word binary, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least) \
        .select("lang", F.col("word").cast("string").alias("phrase"), (F.length("word") > 0).cast("int").alias("n_words"), "n")


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """The bit map of frequent words or pairs. Its size is fixed, however many there are."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (_phrase_codes(batch.column(0).to_pylist(), batch.column(1).to_pylist()) % np.uint64(MAP_BITS)).astype(np.int64)
            yield pa.record_batch([pa.array(bits >> 5), pa.array(1 << (bits & 31))], names=["at", "bit"])

    found = phrases.select("lang", "phrase").mapInArrow(places, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    result = np.zeros(MAP_BITS // 32, "<u4")
    result[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return result.view(np.uint8)


def frequent_phrases(docs: DataFrame, words: DataFrame, pairs: DataFrame | None, least: int, n_ranges: int) -> DataFrame:
    """Pairs of the frequent ``words`` that occur often enough: lang, phrase, n_words and n. With ``pairs``, longer phrases of those."""
    shared = docs.sparkSession.sparkContext.broadcast((_bit_map(words), None if pairs is None else _bit_map(pairs)))
    shortest = 2 if pairs is None else 3
    return docs.select("text", "lang") \
        .mapInArrow(lambda batches: _by_shard(batches, lambda held: _pieces(held, n_ranges, *shared.value)), _PIECE).groupBy("range") \
        .applyInArrow(lambda pieces: _sum_range(pieces, least, shortest), "lang string, phrase string, n_words int, n long")


def _phrase_paths(tables: list[pa.Table], columns: list[str]) -> list[list[Level]]:
    """Automata of the phrases in each table, with common labels. Counts are the numbers of the rows."""
    splits = [[[lang, *phrase.split(" ")] for lang, phrase in zip(t.column("lang").to_pylist(), t.column(c).to_pylist(), strict=True)]
              for t, c in zip(tables, columns, strict=True)]
    codes = {word: i for i, word in enumerate({word for rows in splits for row in rows for word in row})}
    found = []
    for rows in splits:
        labels = np.full((LONGEST + 1, len(rows)), -1)
        for i, row in enumerate(rows):
            labels[: len(row), i] = [codes[word] for word in row]
        numbers = np.where(np.append(labels[1:], np.full((1, len(rows)), -1), axis=0) < 0, np.arange(len(rows)) + 1, 0)
        found.append(automaton(list(labels), list(np.where(labels < 0, 0, numbers))))
    return found


def look_up(counts: pa.Table, asked: pa.Table) -> pa.Table:
    """Compose the parts asked for with the counted phrases: lang, part, longest and n."""
    known, wanted = _phrase_paths([counts, asked], ["phrase", "part"])
    x, y = [], []
    for (i, j), a, b in zip(composed(known, wanted), known, wanted, strict=True):
        ends = (a.count[i] > 0) & (b.count[j] > 0)
        x.append(a.count[i][ends] - 1)
        y.append(b.count[j][ends] - 1)
    return asked.take(pa.array(np.concatenate(y))).select(["lang", "part", "longest"]).append_column(
        "n", counts.column("n").take(pa.array(np.concatenate(x))))


def _span(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _score(n: str, parts: Column) -> Column:
    """How much of its two parts a phrase takes up. Exact at every size."""
    return F.call_function("div", F.col(n).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), parts.cast("decimal(20,0)"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, n_best: int = 2000) -> DataFrame:
    """The phrases of two to four words in each language whose words occur together most exclusively.

    A phrase is scored at the cut into two parts that suits it least (the first of equally bad ones): its
    count ``a`` in two-millionths of the summed counts ``l`` and ``r`` of the parts. Phrases that occur fewer than
    ``least`` times are ignored, and so are those of which a longer phrase covers ``covered`` percent or more.

    Returns lang, rank (from 1, by score, then a, then phrase), phrase, a, l, r, n (all words of the language)
    and score, for the best ``n_best`` of each language. Phrases don't cross punctuation or line ends. Overlapping
    occurrences count. Null texts have no words, and a null language is ``und``. Repeated rows count each time.
    Other columns are ignored. No rows give no rows.
    """
    n_ranges = n_parts(docs, RANGE_BYTES)
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    small_batches(docs.sparkSession)
    words = stored(frequent_words(docs, least), "frequent-words")
    pairs = stored(frequent_phrases(docs, words, None, least, n_ranges), "frequent-pairs")
    found = stored(words.union(pairs).union(frequent_phrases(docs, words, pairs, least, n_ranges)), "frequent-phrases")
    totals = words.where("n_words = 0").select("lang", "n")
    counted = found.where("n_words > 0")
    phrases = counted.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words", F.split("phrase", " ").alias("words"))

    spans = [(start, length) for length in range(1, LONGEST) for start in range(1, LONGEST - length + 2)]
    parts = phrases.select("lang", "a", F.explode(F.filter(F.array(*(
        F.when((F.col("n_words") > length) & (F.col("n_words") >= start + length - 1), _span(start, length)) for start, length in spans)),
        lambda x: x.isNotNull())).alias("part"))
    asked = parts.groupBy("lang", "part").agg(F.max("a").alias("longest"))
    place = F.pmod(F.xxhash64("lang", "text"), F.lit(n_ranges)).alias("place")
    left = counted.withColumn("text", F.col("phrase")).select(place, "lang", "phrase", "n")
    right = asked.withColumn("text", F.col("part")).select(place, "lang", "part", "longest")
    known = left.groupBy("place").cogroup(right.groupBy("place")).applyInArrow(look_up, "lang string, part string, longest long, n long")
    known = stored(known, "phrase-parts")

    whole = phrases.join(known.select("lang", F.col("part").alias("phrase"), "longest"), ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))) \
        .withColumn("first", _span(1, F.col("k"))).withColumn("rest", _span(F.col("k") + 1, F.col("n_words")))
    cuts = cuts.join(known.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(known.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score("a", F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", best.cast("long")).where(F.col("rank") <= n_best) \
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
