"""Language-model scores from probabilistic suffix trees.

The main tree predicts the next word of a text. Its states are contexts of up to two words that change
the prediction: a context is kept if the distribution of what follows diverges enough from that of the
context without its oldest word. Each word is scored in the longest kept context that ends before it,
smoothed with the shorter ones. Below them all is a second tree, which spells words letter by letter, so
that words never seen before have a probability too.

Both trees grow with the training texts. They are tables with a row for each gram, that is a context and the
symbol that follows it, and are never gathered in one place. The grams of the texts to score are in the tables
too, counted as often as the training texts have them, so that every place of a text finds its probability
by one join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, as_bytes, map_batches, once_per_worker, small_batches, stored

END = b""
#: Stands before a text.
START = 1
#: Contexts are kept whose divergence, times their count, is at least so many nats.
LEAST_GAIN = 8.0
CACHED_WORDS = 500_000
_HASH_SEED = 42  # that of Spark's xxhash64
_FLUSH = 500_000
_FLUSH_SYMBOLS = 4_000_000


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased."""
    return (text or b"").translate(ASCII_LOWER).split()


def text_symbols(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one array of word hashes, each text after two starts and with an end; and how many each has."""
    hashes = once_per_worker("word symbols", dict)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    own = [tokens(text) for text in texts]
    words = [w for text in own for w in text]
    for word in {END, *words}.difference(hashes):
        hashes[word] = xxhash.xxh64_intdigest(word, _HASH_SEED)
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    ends = np.cumsum(sizes)
    around = np.column_stack([ends - sizes, ends - sizes, ends]).ravel()
    plain = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return np.insert(plain, around, np.tile(np.array([START, START, hashes[END]], np.uint64), len(own))), sizes + 3


def word_letters(words: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words as one array of letters, each word after four spaces and before one; and how many each has."""
    line = b"".join([b"    %b " % w for w in words])
    return np.frombuffer(line, np.uint8).astype(np.uint64), np.fromiter(map(len, words), np.int64, len(words)) + 5


@dataclass(frozen=True)
class Alphabet:
    """How texts become symbols, and the length of the longest contexts; so many symbols at the start are context only."""

    symbols: Callable[[list[bytes | None]], tuple[np.ndarray, np.ndarray]]
    depth: int


WORDS = Alphabet(text_symbols, 2)
LETTERS = Alphabet(word_letters, 4)


def grams(symbols: np.ndarray, sizes: np.ndarray, depth: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place after the first ``depth`` of a sequence, the symbol with the ``length`` ones before it.

    Returns 64-bit names of this gram, of its context (without the last symbol) and of the shorter gram
    (without the first). A gram of one symbol is named by it, and has neither.
    """
    at = np.flatnonzero(np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= depth)
    code, before = symbols, np.zeros(len(symbols), np.uint64)
    shorter = before
    for _ in range(length):
        shorter, before = code, np.roll(code, 1)
        code = before * np.uint64(0x9E3779B97F4A7C15) + symbols
        code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        code ^= code >> np.uint64(29)
    return code[at], before[at], shorter[at]


def gram_counts(texts: DataFrame, kind: Alphabet, length: int) -> DataFrame:
    """All grams of ``texts`` (text and trains): code, context, shorter, and n, how often those that train have it."""
    def counted(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        symbols, sizes, trains = map(np.concatenate, zip(*held, strict=True))
        code, context, shorter = grams(symbols, sizes, kind.depth, length)
        order = np.argsort(code)
        ordered = code[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        n = np.add.reduceat(np.repeat(trains, sizes - kind.depth)[order], first)
        picked = order[first]
        return pa.record_batch({"code": code[picked].view(np.int64), "context": context[picked].view(np.int64),
                                "shorter": shorter[picked].view(np.int64), "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            if batch.num_rows:
                held.append((*kind.symbols(as_bytes(batch.column(0))), batch.column(1).to_numpy()))
            if sum(len(x[0]) for x in held) >= _FLUSH_SYMBOLS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    small_batches(texts.sparkSession)
    found = texts.select("text", F.col("trains").cast("long")).mapInArrow(count, "code long, context long, shorter long, n long")
    return found.groupBy("code", "context", "shorter").agg(F.sum("n").alias("n"))


def _smoothed(total: Column, followers: Column) -> Column:
    """log10 probability of a symbol seen n times in a context, from ``chance``, that in the shorter context."""
    # Chances of long unseen words are too small for a floating-point number, so they stay logarithms.
    return F.when(F.col("n") > 0, F.log10((F.col("n") + followers * F.pow(F.lit(10.0), "chance")) / (total + followers))) \
        .otherwise(F.col("chance") + F.log10(followers / (total + followers)))


def single_symbols(counts: DataFrame) -> DataFrame:
    """The tree's root, from code, n and chance (log10, before anything is counted): code, chance, expected and seen."""
    total, followers = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total_, followers_ = F.lit(float(total)), F.lit(float(max(1, followers)))
    return counts.select("code", _smoothed(total_, followers_).alias("chance"),
                         (F.col("n") / max(1, total)).alias("expected"), F.col("n").alias("seen"))


def gram_chances(texts: DataFrame, kind: Alphabet, root: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """The longest grams of ``texts``: code, chance (log10 probability of the last symbol) and seen (its count).

    Every context that the texts have is tested, from the shortest on; only those that pass change a chance.
    """
    level = root
    for length in range(1, kind.depth + 1):
        level = stored(gram_counts(texts, kind, length).join(level.withColumnRenamed("code", "shorter"), "shorter").drop("shorter"), "grams")
        n, total = F.col("n"), F.col("total")
        contexts = level.groupBy("context").agg(
            F.sum("n").alias("total"), F.count_if(n > 0).alias("followers"),
            F.sum(F.when(n > 0, n * F.log(n / F.col("expected"))).otherwise(0.0)).alias("gain"))
        contexts = contexts.withColumn("kept", (total > 0) & (F.col("gain") - total * F.log(F.greatest(total, F.lit(1))) >= least_gain))
        level = level.join(contexts.drop("gain"), "context").select(
            "code", F.when(F.col("kept"), _smoothed(total, F.col("followers"))).otherwise(F.col("chance")).alias("chance"),
            (n / F.greatest(total, F.lit(1))).alias("expected"), "seen")
    return level.drop("expected")


def score_sequences(texts: DataFrame, kind: Alphabet, chances: DataFrame) -> DataFrame:
    """Sums over each row of ``texts`` (row, label, text): row, label, n_symbols, n_known, log_counts and score."""
    def places(batch):
        symbols, sizes = kind.symbols(as_bytes(batch.column(2)))
        owner = pa.array(np.repeat(np.arange(len(sizes)), sizes - kind.depth))
        return {"row": batch.column(0).take(owner), "label": batch.column(1).take(owner),
                "code": grams(symbols, sizes, kind.depth, kind.depth)[0].view(np.int64)}

    return map_batches(texts.select("row", "label", "text"), places, "row long, label long, code long").join(chances, "code") \
        .groupBy("row", "label").agg(F.count("*").alias("n_symbols"), F.count_if(F.col("seen") > 0).alias("n_known"),
                                     F.sum(F.log10(F.col("seen") + 1)).alias("log_counts"), F.sum("chance").alias("score"))


def word_counts(texts: DataFrame) -> DataFrame:
    """Each word of ``texts`` (text and trains), and n, how often those that train have it. The end of a text is the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text, trains in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                own = [*tokens(text), END]
                if trains:
                    found.update(own)
                else:
                    found.update({w: 0 for w in own if w not in found})
            if len(found) > _FLUSH:
                yield _counted(found)
                found = Counter()
        yield _counted(found)

    small_batches(texts.sparkSession)
    return texts.select("text", "trains").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})


def spelled_words(words: DataFrame) -> DataFrame:
    """Words (word and n) with their log10 probability by letters: code, n and chance. Those with n > 0 train, each once."""
    texts = words.select(F.xxhash64("word").alias("row"), F.col("n").alias("label"), F.col("word").alias("text"), (F.col("n") > 0).alias("trains"))
    root = single_symbols(gram_counts(texts, LETTERS, 0).withColumn("chance", F.lit(-math.log10(256))))
    return score_sequences(texts, LETTERS, gram_chances(texts, LETTERS, root)) \
        .select(F.col("row").alias("code"), F.col("label").alias("n"), F.col("score").alias("chance"))


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score whole texts with trees learned from ``training``, beside a word-count baseline.

    ``training`` has a column text, or is a condition: the rows of ``docs`` that meet it then train, and are
    counted in the same pass.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (log10 probability by add-one word counts) and score
    (that of the trees). Null texts count as empty and have the end only. With no training text, all letters
    are equally likely. Other columns are ignored.
    """
    if isinstance(training, Column):
        texts = docs.select("text", F.coalesce(training, F.lit(False)).alias("trains"))
    else:
        texts = docs.select("text", F.lit(False).alias("trains")).union(training.select("text", F.lit(True)))
    counts = stored(word_counts(texts), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    chances = gram_chances(texts, WORDS, single_symbols(stored(spelled_words(counts), "spelled-words")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("label"), "text")
    return score_sequences(rows, WORDS, chances).select(
        F.col("label").alias("doc_id"), F.col("n_symbols").alias("n_tokens"), "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_symbols") * math.log10(n_tokens + n_words + 1)).alias("base_score"), "score")
