"""Which fields and types raw documents hold, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def document_fields(text: str | None) -> set[tuple[str, str]]:
    """Every path of a JSON document with the types found there; empty unless the text is exactly one JSON value.

    The document is ``$``, a field adds its name after a dot, and all elements of an array share ``[]``.
    """
    try:
        # Numbers are read as floats, so that integers of any length pass.
        todo: list[tuple[str, Any]] = [("$", json.loads(text or "", parse_int=float, parse_constant=_no_constant))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", x) for name, x in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", x) for x in value]
    return found


def schema_drift(documents: DataFrame) -> DataFrame:
    """Per kind, path and type: how many documents have it, and when it was first and last seen.

    ``documents`` has kind, text and seen_at. Texts that aren't JSON are left out. Fields are counted for
    each batch of documents where it is read, so only a few rows for each of them are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str, str], list[int]] = {}
            for kind, text, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for path, type_ in document_fields(text):
                    own = found.setdefault((kind, path.encode("utf-8", "replace").decode(), type_), [0, at, at])
                    own[:] = own[0] + 1, min(own[1], at), max(own[2], at)
            rows = [(*key, *value) for key, value in found.items()]
            names = ("kind", "path", "type", "documents", "first", "last")
            kinds = [pa.string()] * 3 + [pa.int64()] * 3
            yield pa.record_batch([pa.array([r[i] for r in rows], kinds[i]) for i in range(6)], names=names)

    counted = documents.select("kind", "text", F.unix_micros("seen_at").alias("at")).mapInArrow(
        count, "kind string, path string, type string, documents long, first long, last long")
    return counted.groupBy("kind", "path", "type").agg(
        F.sum("documents").alias("documents"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"))
