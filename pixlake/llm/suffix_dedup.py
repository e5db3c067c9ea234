"""Removing repeated strings: every byte that a long string covers which an earlier document has too.

Segments of text that may recur are brought together by key (:mod:`pixlake.llm.recurring`). Each owner builds the
suffix array of its segments. Suffixes whose first ``WINDOW`` bytes agree lie side by side in it, so the common
prefixes of neighbours show every repeated string and the smallest document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.llm.columns import boxed, grouped, text_bytes, unboxed
from pixlake.llm.recurring import Batch, Shard, covered_units, later_copies, recurring_spans
from pixlake.llm.suffixes import permuted_common_prefixes, suffix_array
from pixlake.llm.windows import Windows
from pixlake.sources.tables import read_table

#: Bytes of a repeated string.
WINDOW = 50
GRAM = 16
#: Bytes of segments in one suffix array, which takes about 80 times as much memory while it is built and read.
SHARD_BYTES = 1_000_000
#: Never occurs in UTF-8.
SEPARATOR = 0xFF


def _read(text: np.ndarray, ends: np.ndarray) -> Batch:
    return Batch(text, text, ends, None, None)


def repeated_runs(shard: Shard, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first byte and length of each run covered by strings that a smaller document has."""
    places = shard.size + 1
    segment = np.repeat(np.arange(len(places), dtype=np.int32), places)
    first = np.cumsum(places) - places
    offset = np.arange(len(segment)) - first[segment]
    text = np.full(len(segment), SEPARATOR, np.uint8)
    text[offset < shard.size[segment]] = shard.text
    order = suffix_array(text)
    string = np.cumsum(permuted_common_prefixes(text, order)[order] < window)
    starts_window = (offset + window <= shard.size[segment])[order]
    order, string = order[starts_window], string[starts_window]
    doc = shard.doc[segment[order]]
    _, ends = grouped(string)
    if not len(ends):
        none = np.empty(0, np.int64)
        return none, none, none
    smallest = np.minimum.reduceat(doc, np.append(0, ends[:-1]))
    at = np.sort(order[np.repeat(smallest, np.diff(ends, prepend=0)) < doc])
    new = np.flatnonzero(np.append(True, np.diff(at) != 1))[: len(at)]
    windows = np.diff(np.append(new, len(at)))
    return segment[at[new]], offset[at[new]], windows + window - 1


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy`` (true if a smaller doc_id has the same whole text) and ``spans`` (packed covered runs)."""
    spread = docs.repartition("doc_id")
    copies = later_copies(docs)
    spans = recurring_spans(spread.select("doc_id", "text"), copies, Windows(WINDOW, GRAM), _read, repeated_runs, SHARD_BYTES)
    return spread.join(copies.hint("shuffle_hash"), "doc_id", "left").join(spans.hint("shuffle_hash"), "doc_id", "left")


def removed_bytes(n: int, copy: bool | None, spans: list[bytes] | None) -> np.ndarray:
    """Which bytes of a text go."""
    return np.full(n, n >= WINDOW) if copy else covered_units(spans, n)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, ends = text_bytes(batch.column("text"))
        out = []
        low = 0
        for doc, copy, spans, end in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copy", "spans")), ends, strict=True):
            gone = removed_bytes(int(end) - low, copy, spans)
            runs = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            kept = text[low:end][~gone] if runs else text[low:end]
            out.append((doc, len(gone), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
            low = int(end)
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], _DIGEST_NAMES)


_DIGEST = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_DIGEST_NAMES = [c.split()[0] for c in _DIGEST.split(", ")]


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat an earlier document in how many runs, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_repeats(docs).mapInArrow(_digests, _DIGEST)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, ends = text_bytes(batch.column("text"))
        kept: list[str | None] = []
        low = 0
        for copy, spans, end, null in zip(
            batch.column("copy").to_pylist(), batch.column("spans").to_pylist(), ends, batch.column("text").is_null().to_pylist(), strict=True
        ):
            one = text[low:end]
            # Half a character can't stay; what a run cuts through goes with it.
            kept.append(None if null else one[~removed_bytes(len(one), copy, spans)].tobytes().decode("utf-8", "ignore"))
            low = int(end)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(kept, pa.string())).drop_columns(["copy", "spans"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated strings; documents of which nothing is left but white space go as a whole.

    Needs doc_id and text; other columns pass through, except ``n_chars``, which follows the text. Texts that
    were NULL or blank before stay as they are.
    """
    blank = F.coalesce(~F.col("text").rlike(r"\S"), F.lit(True))
    flagged = with_repeats(boxed(docs).withColumn("was_blank", blank))
    cut = flagged.mapInArrow(_cut, flagged.drop("copy", "spans").schema)
    return unboxed(cut.where(F.col("was_blank") | F.col("text").rlike(r"\S")), docs)
