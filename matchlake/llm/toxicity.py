"""Toxicity by multiple-instance learning: labels are given for documents, scores are learned for sentences.

A sentence's probability is a logistic function of its words, a word's weight the sum over its
character n-grams, so that inflected and unseen forms of a word are recognised. A document is toxic
if any of its sentences is: its probability is the noisy-or of theirs. Training follows the gradient
of the document labels through the noisy-or, which then shows which sentences offend.
"""

from __future__ import annotations

import math
import uuid
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, as_bytes, map_batches, once_per_worker

N_FEATURES = 1 << 18
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
CACHED_WORDS = 500_000


def _kind(b: int) -> int:
    if b in b".!?\n":
        return 10
    letter = b >= 128 or chr(b).isalpha()
    return ASCII_LOWER[b] if letter else 32


#: Letters in lower case; what ends a sentence becomes a line feed, any other character a space.
SENTENCES = bytes(_kind(b) for b in range(256))


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its character n-grams of 4 and 5, ends marked."""
    marked = f"^{word.decode('utf-8', 'replace')}$"
    found = {zlib.crc32(marked[i : i + n].encode()) % N_FEATURES for n in (4, 5) for i in range(len(marked) - n + 1)}
    return sorted(found | {zlib.crc32(marked.encode()) % N_FEATURES})


@dataclass
class ToxicityModel:
    """Feature weights, and the bias of a sentence."""

    weights: np.ndarray
    bias: float

    def word_weight(self, word: bytes) -> float:
        return float(self.weights[word_features(word)].sum())


def fit(texts: list[bytes], labels: list[int], costs: list[float], steps: int = 150, rate: float = 0.05,
        penalty: float = 2e-6) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent (Adam) through the noisy-or."""
    vocabulary: dict[bytes, int] = {}
    tokens = array("i")
    sentence_starts: list[int] = []
    doc_starts: list[int] = []
    kept: list[int] = []
    for at, text in enumerate(texts):
        sentences = [s for s in (set(line.split()) for line in text.translate(SENTENCES).split(b"\n")) if s]
        if sentences:
            kept.append(at)
            doc_starts.append(len(sentence_starts))
        for words in sentences:
            sentence_starts.append(len(tokens))
            tokens.extend(vocabulary.setdefault(w, len(vocabulary)) for w in sorted(words))
    weights = np.zeros(N_FEATURES)
    y, cost = np.array(labels, float)[kept], np.array(costs, float)[kept]
    if not kept or len(set(y)) < 2:
        rate_of_toxic = (y * cost).sum() / cost.sum() if kept else 0.0
        return ToxicityModel(weights, math.log((rate_of_toxic + 1e-3) / (1 - rate_of_toxic + 1e-3)))
    packed, sizes = array("i"), array("i")
    for word in vocabulary:
        own = word_features(word)
        packed.extend(own)
        sizes.append(len(own))
    flat = np.array(packed)
    word_starts = np.cumsum(sizes) - np.array(sizes)
    word_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    # Only features that the sample holds are trained.
    used, flat = np.unique(flat, return_inverse=True)
    word_ids, sentence_starts_, doc_starts_ = np.array(tokens), np.array(sentence_starts), np.array(doc_starts)
    sentence_of = np.repeat(np.arange(len(sentence_starts)), np.diff([*sentence_starts, len(tokens)]))
    doc_of = np.repeat(np.arange(len(doc_starts)), np.diff([*doc_starts, len(sentence_starts)]))
    cost = cost / cost.sum()
    w = np.zeros(len(used) + 1)
    w[-1] = -5.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        word_weight = np.add.reduceat(w[flat], word_starts)
        z = np.add.reduceat(word_weight[word_ids], sentence_starts_) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        none = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-9)), doc_starts_)  # log of "no sentence is toxic"
        doc_p = np.clip(-np.expm1(none), 1e-9, 1)
        # d loss / d z: p for a clean document; for a toxic one, each sentence by its share in the noisy-or.
        slope = np.where(y == 1, -np.exp(none) / doc_p, 1.0) * cost
        by_sentence = slope[doc_of] * p
        by_word = np.bincount(word_ids, by_sentence[sentence_of], len(sizes))
        gradient = np.append(np.bincount(flat, by_word[word_of], len(used)), by_sentence.sum())
        gradient[:-1] += penalty * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on labelled documents: of each class, at most ``per_class`` rows, chosen by a hash of doc_id.

    ``labels`` holds doc_id and toxic (0 or 1; null rows are skipped). The sample bounds what reaches
    the driver; each class keeps its true share of the loss through the cost of its rows.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text IS NOT NULL") \
        .select("doc_id", "toxic", F.col("text").cast("binary").alias("text")).toArrow().sort_by("doc_id").to_pydict()
    drawn = {label: max(1, min(per_class, n)) for label, n in counts.items()}
    return fit(rows["text"], rows["toxic"], [counts[y] / drawn[y] for y in rows["toxic"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: doc_id, score (0 to 1), predicted (1 from 0.5 on) and the offending sentences.

    ``offending`` lists the sentences whose own probability is at least 0.5, with byte offsets into the
    text. Null or wordless texts score 0. Returns one row per row of ``docs``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    def score(batch):
        own, known = once_per_worker(key, lambda: (shared.value, {}))
        scores, offending = [], []
        for text in as_bytes(batch.column(1)):
            at, clean, found = 0, 0.0, []
            for line in (text or b"").translate(SENTENCES).split(b"\n"):
                words = set(line.split())
                if words:
                    z = own.bias
                    for w in words:
                        v = known.get(w)
                        if v is None:
                            if len(known) >= CACHED_WORDS:
                                known.clear()
                            v = known[w] = own.word_weight(w)
                        z += v
                    z = max(-30.0, min(30.0, z))
                    clean -= math.log1p(math.exp(z))  # log of 1 - p
                    if z >= 0:
                        found.append({"start": at, "end": at + len(line), "score": 1 / (1 + math.exp(-z))})
                at += len(line) + 1
            scores.append(-math.expm1(clean))
            offending.append(found)
        return {"doc_id": batch.column(0), "score": scores, "predicted": [int(s >= 0.5) for s in scores],
                "offending": offending}

    return map_batches(docs.select("doc_id", "text"), score,
                       "doc_id long, score double, predicted int, "
                       "offending array<struct<start: int, end: int, score: double>>")
