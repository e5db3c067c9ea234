"""Removing repeated phrases: every word of a long passage that an earlier document has too.

Segments of text that may recur are brought together by key (:mod:`pixlake.llm.recurring`). Each owner first confirms
which windows of words recur in its segments. These phrases make one Aho-Corasick automaton for the shard, and all
segments stream through it, which finds every occurrence of every phrase in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixlake.llm.columns import boxed, grouped, slices, text_bytes, unboxed
from pixlake.llm.recurring import Batch, Shard, covered_units, later_copies, recurring_spans
from pixlake.llm.windows import Windows, words
from pixlake.sources.tables import read_table

#: Words of a repeated passage.
WINDOW = 13
GRAM = 4
#: An automaton takes up to 30 times the bytes of the phrases in it.
SHARD_BYTES = 3_000_000
#: Words are numbered within a shard and spelled with this many different letters, which keeps each step of the
#: automaton short.
LETTERS = 32


def _read(text: np.ndarray, ends: np.ndarray) -> Batch:
    # A space between documents, so that no word goes on in the next one.
    lengths = np.diff(ends, prepend=0)
    spaced = np.full(len(text) + len(ends), 32, np.uint8)
    spaced[slices(ends - lengths + np.arange(len(ends)), lengths)] = text
    first, last, hashes = words(spaced)
    return Batch(spaced, hashes, np.searchsorted(first, ends + np.arange(len(ends))), first, last)


def _spelled(numbers: np.ndarray, length: int) -> str:
    """Each number as ``length`` letters; only the first of them is upper case, so matches start at whole words."""
    digits = (numbers[:, None] // LETTERS ** np.arange(length)) % LETTERS
    digits[:, 0] += LETTERS
    return (digits.astype(np.uint8) + 64).tobytes().decode("latin-1")


def repeated_phrases(shard: Shard, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first word and number of words of each run covered by phrases that a smaller document has."""
    batch = _read(shard.text, np.cumsum(shard.size))
    _, word = np.unique(batch.units, return_inverse=True)
    counts = np.diff(batch.ends, prepend=0)
    first = batch.ends - counts
    n_windows = np.maximum(counts - window + 1, 0)
    segment = np.repeat(np.arange(len(counts)), n_windows)
    at = slices(first, n_windows)
    # Confirm: equal sequences of words, held by different documents.
    prints = np.zeros(len(at), np.uint64)
    for k in range(window):
        prints = prints * np.uint64(0x9E3779B97F4A7C15) + batch.units[at + k]
    order = np.lexsort((shard.doc[segment], prints))
    _, ends = grouped(prints[order])
    none = np.empty(0, np.int64)
    if not len(ends):
        return none, none, none
    begins = np.append(0, ends[:-1])
    doc = shard.doc[segment[order]]
    recurs = np.flatnonzero(doc[begins] != doc[ends - 1])
    if not len(recurs):
        return none, none, none
    smallest = doc[begins][recurs]
    length = max(1, int(np.ceil(np.log(int(word.max()) + 1) / np.log(LETTERS))))
    spelled = _spelled(word, length)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, start in enumerate((at[order[begins[recurs]]] * length).tolist()):
        automaton.add_word(spelled[start : start + window * length], number)
    automaton.make_automaton()
    # Stream: a phrase may not reach from one segment into the next.
    found = np.array(list(automaton.iter(spelled)), np.int64).reshape(-1, 2)
    start = (found[:, 0] + 1) // length - window
    of = np.searchsorted(batch.ends, start, "right")
    covered = (start + window <= batch.ends[of]) & (smallest[found[:, 1]] < shard.doc[of])
    start, of = start[covered], of[covered]
    # Occurrences come in order; neighbours make one run.
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(of) != 0)))[: len(start)]
    windows = np.diff(np.append(new, len(start)))
    return of[new], (start - first[of])[new], windows + window - 1


def with_repeated_phrases(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy`` (true if a smaller doc_id has the same whole text) and ``spans`` (packed covered words)."""
    spread = docs.repartition("doc_id")
    copies = later_copies(docs)
    spans = recurring_spans(spread.select("doc_id", "text"), copies, Windows(WINDOW, GRAM), _read, repeated_phrases, SHARD_BYTES)
    return spread.join(copies.hint("shuffle_hash"), "doc_id", "left").join(spans.hint("shuffle_hash"), "doc_id", "left")


def _kept_words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    """Per document: how many words it has, how many go, and the kept ones joined by single spaces."""
    read = _read(*text_bytes(batch.column("text")))
    low = 0
    for copy, spans, end in zip(batch.column("copy").to_pylist(), batch.column("spans").to_pylist(), read.ends.tolist(), strict=True):
        n = end - low
        gone = np.full(n, n >= WINDOW) if copy else covered_units(spans, n)
        first, last = read.first[low:end][~gone], read.last[low:end][~gone]
        # The byte after each word is white space; it becomes the one space between words.
        kept = read.text[slices(first, last - first + 1)]
        kept[np.cumsum(last - first + 1) - 1] = 32
        yield n, int(gone.sum()), kept[:-1].tobytes()
        low = end


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [(n, removed, hashlib.sha256(kept).hexdigest()) for n, removed, kept in _kept_words(batch)]
        if out:
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c) for c in zip(*out, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )


def repeated_phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a passage of an earlier document, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_repeated_phrases(docs).mapInArrow(_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            kept.decode() if removed else text
            for (_, removed, kept), text in zip(_kept_words(batch), batch.column("text").to_pylist(), strict=True)
        ]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["copy", "spans"])


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages. Changed texts have single spaces between words; the others stay as they are.

    Needs doc_id and text; other columns pass through, except ``n_chars``, which follows the text.
    """
    flagged = with_repeated_phrases(boxed(docs))
    return unboxed(flagged.mapInArrow(_cut, flagged.drop("copy", "spans").schema), docs)
