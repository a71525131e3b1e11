"""Words of many texts at once, as Arrow and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ASCII_LOWER

#: Texts are split together up to so many bytes; a longer text is split alone.
SLICE_BYTES = 8_000_000


def n_parts(docs: DataFrame, part_bytes: int) -> int:
    """How many parts of so many bytes the texts of ``docs`` make, at least one."""
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, -(-n_bytes // part_bytes))


def text_slices(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts are split together."""
    sizes = np.array([len(x) for x in batch.column(column).cast(pa.binary()).fill_null(b"").to_pylist()], np.int64)
    slices = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, gaps: bytes, breaks: bytes = b"") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, A to Z lower-cased; the text of each word; and the piece of each word.

    Words end at the bytes in ``gaps`` and ``breaks``. A piece ends at a byte in ``breaks`` and with its text.
    Null texts have no words.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = 1
    kinds[list(breaks)] = 2
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    letters = np.frombuffer(ASCII_LOWER, np.uint8)[data[inside]]
    ends = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return words, owner, np.cumsum(kind == 2)[starts] + owner
