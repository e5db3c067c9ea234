"""Moving text and packed numbers between Arrow columns and numpy, without a Python object per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column end to end, and where each ends. NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    if not len(column) or data is None or ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(column), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary column whose rows are consecutive slices of ``values``; ``ends`` counts values."""
    offsets = np.concatenate(([0], ends)).astype(np.int64) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and where the run of each ends."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)) if len(keys) else np.empty(0, np.int64)
    return keys[ends - 1] if len(keys) else keys, ends


def slices(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def boxed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, rest``: all other columns go into one struct, where their names can't clash with helper columns."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest, F.lit(True).alias("_present")).alias("rest"))


def unboxed(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again; ``n_chars`` follows the text if it's there."""
    out = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in like.columns}
    if "n_chars" in out:
        out["n_chars"] = F.length("text").cast(like.schema["n_chars"].dataType)
    return docs.select(*(value.alias(c) for c, value in out.items()))
