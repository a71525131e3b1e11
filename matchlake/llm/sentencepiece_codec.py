"""SentencePiece encoding and decoding with a shared-prefix forward pass.

Texts are cut into marked words (a run of spaces with what follows it), since no piece of the
supported models spans a word's end. The distinct new words of a batch are sorted, which is a
depth-first walk of their trie, and the forward table of one word is reused for the prefix that it
shares with the next.

The models are merge-based (BPE). For them the best segmentation is the one that the merges make, not
the one with the greatest sum of scores, so a forward state holds the last piece of the prefix's
segmentation: the only piece that ends there and that no earlier merge would join with the piece
before it. Results equal those of the SentencePiece library.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import map_batches, once_per_worker

MARK = "▁"
#: Stands for a mark that is in the text itself, so that it isn't taken for a space. No text can hold it.
OWN_MARK = "\ud800"
CACHED_WORDS = 600_000
_WORDS = re.compile(" *[^ ]+| +$")


def _shared_prefixes(words: list[str], most: int = 32) -> list[int]:
    """How many leading characters each word shares with the one before, up to ``most``."""
    if not words:
        return []
    letters = np.array([w[:most] for w in words], f"U{most}").view(np.uint32).reshape(-1, most)
    same = (letters[1:] == letters[:-1]) & (letters[1:] != 0)
    return [0, *np.where(same.all(1), most, same.argmin(1)).tolist()]


class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback, and words encoded so far."""

    def __init__(self, path: str):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(own.id_to_piece(i), i) for i in range(own.get_piece_size())
                  if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p, _ in pieces):
            raise ValueError("this model has pieces that span words")
        self.packed = {p: np.int32(i).tobytes() for p, i in pieces}
        self.byte_ids = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if own.unk_id() in self.byte_ids:
            raise ValueError("this model has no byte fallback")
        self.text_of = np.full(own.get_piece_size(), b"", object)
        for piece, i in pieces:
            self.text_of[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.text_of[i] = bytes([b])
        self.reach: dict[str, int] = {}
        for piece in self.packed:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 1))
        # When a piece is merged: single characters are there from the start, then the highest score first.
        self.merged_at = {p: -1.0 if len(p) == 1 else -own.get_score(i) for p, i in pieces}
        #: Where a line feed is in no longer piece, lines can be encoded apart.
        self.split_lines = not any("\n" in p and len(p) > 1 for p in self.packed)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the last merge of a piece joins; None if merging never makes the piece."""
        if piece not in self.halves:
            parts = list(piece)
            joined = None
            while len(parts) > 1:
                ranks = [self.merged_at.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                at = int(np.argmin(ranks))
                if ranks[at] == np.inf:
                    break
                joined = (parts[at], parts[at + 1])
                parts[at : at + 2] = ["".join(joined)]
            self.halves[piece] = joined if len(parts) == 1 else None
        return self.halves[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two pieces that stand side by side.

        Undoes the merges of both sides, latest first. The border falls if the two parts that touch it
        at any time could be merged before the next merge of either side.
        """
        key = (left, right)
        if key not in self.apart:
            until, ok = np.inf, True
            while ok:
                ok = self.merged_at.get(left + right, np.inf) >= until
                a, b = self.merged_at.get(left, -1.0), self.merged_at.get(right, -1.0)
                if not ok or max(a, b) < 0:
                    break
                # Of equal merges the left one comes first: the border's own precedes one to its right.
                if a > b:
                    until, left = a, self.last_merge(left)[1]
                else:
                    until, right = np.nextafter(b, np.inf), self.last_merge(right)[0]
            self.apart[key] = ok
        return self.apart[key]

    def encode_words(self, words: list[str]) -> None:
        """Encode distinct words in sorted order, each from where it leaves the prefix of the one before."""
        words = sorted(words)
        last = [""]  # the last piece of every prefix, which is where the path to it comes from
        for word, shared in zip(words, _shared_prefixes(words), strict=True):
            del last[shared + 1 :]
            for end in range(len(last), len(word) + 1):
                last.append(self._last_piece(word, end, last))
            path, end = [], len(word)
            while end:
                piece = last[end]
                path.append(self.packed.get(piece) or self._fallback(piece))
                end -= len(piece)
            self.words[word] = b"".join(reversed(path))

    def _last_piece(self, word: str, end: int, last: list[str]) -> str:
        # Longer pieces with this ending don't exist.
        for start in range(max(0, end - self.reach.get(word[max(0, end - 2) : end], 1)), end - 1):
            piece = word[start:end]
            if piece in self.packed and (not start or self.stay_apart(last[start], piece)) and self.last_merge(piece):
                return piece
        return word[end - 1 : end]

    def _fallback(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in (MARK if char == OWN_MARK else char).encode()], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text."""
        cut = [self._cut(text) for text in texts]
        new = set().union(*cut).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = set().union(*cut)
        self.encode_words(list(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def _cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text.replace(MARK, OWN_MARK)
        if not self.split_lines:
            return [self._marked(w) for w in _WORDS.findall(text)]
        out = []
        for k, line in enumerate(text.split("\n")):
            if k:
                out.append("\n")
            if "  " in line or line[-1:] == " ":
                out += [self._marked(w) for w in _WORDS.findall(line)]
            elif line:
                first, *rest = line.split(" ")
                if first:
                    out.append(first)
                out += [MARK + w for w in rest]
        return out

    @staticmethod
    def _marked(word: str) -> str:
        return word.replace(" ", MARK)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return b"".join(self.text_of[ids].tolist())[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens and token_ids, one row per row of ``docs``.

    ``model_path`` is a SentencePiece BPE model file that every executor can read. Null and empty texts
    have no tokens. Other columns are ignored.
    """
    def encode(batch):
        model = once_per_worker(f"pieces {model_path}", lambda: PieceModel(model_path))
        ids = model.encode(batch.column(1).to_pylist())
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return {"doc_id": batch.column(0), "n_tokens": np.diff(ends),
                "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))}

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, n_tokens int, token_ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn the column token_ids back into text; all other columns stay. Null gives the empty text."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = once_per_worker(f"pieces {model_path}", lambda: PieceModel(model_path))
        return ids.map(lambda x: "" if x is None else model.decode(np.asarray(x, np.int64)))

    return encoded.withColumn("text", decode("token_ids"))
