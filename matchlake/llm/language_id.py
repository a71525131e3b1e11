"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word from both ends and gives each position a probability for every
language; a document's probabilities are the mean over all its positions. Its state starts anew at each
word, so a word's result is computed once and reused wherever the word occurs. Training is
backpropagation through time in numpy.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER, as_bytes, map_batches, once_per_worker

UNDETERMINED = "und"
HIDDEN = 12
#: Labelled documents of each language that the network is trained on, at most.
SAMPLE_PER_LANGUAGE = 150
#: Longer words are read in pieces of so many bytes.
LONGEST_WORD = 24
CACHED_WORDS = 500_000

#: Lower-cases A to Z and turns every other ASCII character into a space.
LETTERS = bytes(ASCII_LOWER[b] if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters, long ones in pieces."""
    words = (text or b"").translate(LETTERS).split()
    if any(len(w) > LONGEST_WORD for w in words):
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteNetwork:
    """Parameters of both directions: input (256 x 3H), recurrent (H x 3H), bias; then the output layer."""

    languages: list[str]
    parts: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        parts = {"out": draw.normal(0, 0.2, (2 * hidden, len(languages))), "out_bias": np.zeros(len(languages))}
        for side in ("ahead", "back"):
            parts |= {f"{side}_in": draw.normal(0, 0.3, (257, 3 * hidden)), f"{side}_hidden": draw.normal(0, hidden**-0.5, (hidden, 3 * hidden))}
        return cls(languages, {k: v.astype(np.float32) for k, v in parts.items()})

    def _read(self, side: str, steps: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte (time x words x H) and what backpropagation needs. 256 leaves a state as it is."""
        table, recurrent = self.parts[f"{side}_in"], self.parts[f"{side}_hidden"]
        h = np.zeros((steps.shape[1], len(recurrent)), np.float32)
        n, states, kept = len(recurrent), [], []
        for symbols in steps:
            x, r = table[symbols], h @ recurrent
            gates = _sigmoid(x[:, : 2 * n] + r[:, : 2 * n])
            update, reset = gates[:, :n] * (symbols < 256)[:, None], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + reset * r[:, 2 * n :])
            kept.append((symbols, h, r[:, 2 * n :], gates, update, new))
            h = h + update * (new - h)
            states.append(h)
        return np.stack(states), kept

    def _learn(self, side: str, kept: list, slopes: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        """Backpropagation through time for one direction; slopes are those of its states."""
        recurrent, n = self.parts[f"{side}_hidden"], len(self.parts[f"{side}_hidden"])
        later = np.zeros_like(slopes[0])
        for t in range(len(kept) - 1, -1, -1):
            symbols, before, pulled, gates, update, new = kept[t]
            reset, d = gates[:, n:], later + slopes[t]
            d_new = d * update * (1 - new**2)
            real = (symbols < 256)[:, None]
            d_update = d * (new - before) * gates[:, :n] * (1 - gates[:, :n]) * real
            d_reset = d_new * pulled * reset * (1 - reset)
            from_input = np.concatenate([d_update, d_reset, d_new], 1)
            from_state = np.concatenate([d_update, d_reset, d_new * reset], 1)
            np.add.at(grads[f"{side}_in"], symbols, from_input)
            grads[f"{side}_hidden"] += before.T @ from_state
            later = d * (1 - update) + from_state @ recurrent.T

    def _layout(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes as time x words, padded with 256, and for each place the same word's byte from the end."""
        sizes = np.array([len(w) for w in words])
        steps = np.full((len(words), sizes.max()), 256)
        steps[np.arange(steps.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        return steps.T, np.maximum(sizes - 1 - np.arange(steps.shape[1])[:, None], 0)

    def _positions(self, words: list[bytes]):
        steps, mirror = self._layout(words)
        column = np.arange(len(words))
        real = steps < 256
        ahead, kept = self._read("ahead", steps)
        back, kept_back = self._read("back", np.where(real, steps[mirror, column], 256))
        both = np.concatenate([ahead, back[mirror, column]], 2)
        z = both @ self.parts["out"] + self.parts["out_bias"]
        p = np.exp(z - z.max(2, keepdims=True))
        return p / p.sum(2, keepdims=True), real, both, kept, kept_back, mirror

    def label_words(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum over its positions of every language's probability."""
        p, real, *_ = self._positions(words)
        return (p * real[:, :, None]).sum(0)

    def train(self, words: list[bytes], labels: np.ndarray, least_steps: int = 250, batch: int = 256, rate: float = 0.01) -> None:
        """Minimise the cross-entropy of the word's language at every position (Adam). Few words are read several times."""
        passes = -(-least_steps * min(batch, len(words)) // len(words))
        draw = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        spread = {k: np.zeros_like(v) for k, v in self.parts.items()}
        n, step, total = len(self.parts["ahead_hidden"]), 0, passes * -(-len(words) // batch)
        for _ in range(passes):
            order = draw.permutation(len(words))
            for start in range(0, len(order), batch):
                own = order[start : start + batch]
                p, real, both, kept, kept_back, mirror = self._positions([words[i] for i in own])
                p[:, np.arange(len(own)), labels[own]] -= 1
                p *= (real / real.sum())[:, :, None]
                grads = {k: np.zeros_like(v) for k, v in self.parts.items()}
                grads["out"], grads["out_bias"] = np.einsum("tbh,tbl->hl", both, p), p.sum((0, 1))
                slopes = p @ self.parts["out"].T
                self._learn("ahead", kept, slopes[:, :, :n], grads)
                # The mirror of a word's mirror is the word, so the same places lead back.
                self._learn("back", kept_back, slopes[:, :, n:][mirror, np.arange(len(own))] * real[:, :, None], grads)
                step += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    self.parts[k] -= (rate * (1 - step / (total + 1)) * (mean[k] / (1 - 0.9**step))
                                      / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def train_network(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Train on ``docs`` (doc_id, text, lang), at most ``per_language`` documents of each language.

    They are chosen by a hash of doc_id, which bounds what reaches the driver. All of their words are read, each
    once for its language. Rows without text or lang teach nothing; without any, the network knows no language.
    """
    own = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    languages = sorted(r.lang for r in own.select("lang").distinct().collect())
    if not languages:
        return ByteNetwork.fresh([])
    chosen = None
    for language in languages:
        part = own.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language)
        chosen = part if chosen is None else chosen.union(part)

    def distinct_words(batch):
        found = [sorted(set(words_of(t))) for t in as_bytes(batch.column(0))]
        langs = batch.column(1).to_pylist()
        return {"lang": [lang for lang, words in zip(langs, found, strict=True) for _ in words], "word": [w for words in found for w in words]}

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    pairs = map_batches(texts.select("text", "lang"), distinct_words, "lang string, word binary").distinct().toArrow() \
        .sort_by([("word", "ascending"), ("lang", "ascending")])
    words = pairs.column("word").to_pylist()
    labels = np.array([languages.index(lang) for lang in pairs.column("lang").to_pylist()], np.int64)
    network = ByteNetwork.fresh(languages)
    if words:
        network.train(words, labels)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, one row per row of ``docs``.

    ``score`` is the language's mean probability over all positions. Texts that are null or have no letter
    are ``und`` with score 0, and so is everything if the network knows no language. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    key = uuid.uuid4().hex

    def identify(batch):
        own, known = once_per_worker(key, lambda: (shared.value, {}))
        names, scores = [], []
        texts = as_bytes(batch.column(1))
        cut = [words_of(t) if own.languages and _has_letter(t) else [] for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = sorted({w for words in cut for w in words}.difference(known), key=len)
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            known.update(zip(part, own.label_words(part), strict=True))
        for words in cut:
            if words:
                mean = np.array([known[w] for w in words]).sum(0) / sum(map(len, words))
                names.append(own.languages[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            else:
                names.append(UNDETERMINED)
                scores.append(0.0)
        return {"doc_id": batch.column(0), "lang_pred": names, "score": scores}

    return map_batches(docs.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double")


def _has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return any(chr(b).isalpha() for b in text[:64] if b < 128) or any(c.isalpha() for c in text.decode())
