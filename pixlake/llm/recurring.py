"""Finding windows of text that recur in several documents, without sending every window over the network.

1. Each document is cut into segments of windows with one key (:mod:`pixlake.llm.windows`). Four bytes of each
   key go to the task that owns it, which tells the documents whose keys other documents have too.
2. Only those segments travel, to the owner of their key. Equal windows have equal keys, so each owner can
   settle its windows alone, with a suffix array or an automaton.
3. The covered spans go back to their documents.

Whole copies of a text are settled first by a group-by. Copies of a segment inside one Arrow batch are settled
in that batch, so a passage that very many documents share reaches its owner once a batch, not once a document.

Null ids: such rows take no part and lose nothing. Rows that repeat an id count as one document; if their texts differ,
each text is cut where any of them recurs, so give different texts different ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixlake.llm.columns import grouped, packed, slices, text_bytes
from pixlake.llm.windows import Windows, mixed, run_hashes, segments

ASKED = "slot int, known boolean, docs binary, keys binary"
SHARED = "doc_id long, keys binary"
SENT = "slot int, docs binary, starts binary, lengths binary, sizes binary, keys binary, text binary"
SPANS = "doc_id long, spans binary"


@dataclass
class Batch:
    """Documents of one Arrow batch: bytes end to end, and the units (bytes or words) that windows count."""

    text: np.ndarray
    units: np.ndarray
    #: Where each document's units end.
    ends: np.ndarray
    #: First byte and end of each unit; None if units are bytes.
    first: np.ndarray | None
    last: np.ndarray | None

    def byte_ranges(self, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.first is None:
            return start, length
        return self.first[start], self.last[start + length - 1] - self.first[start]


Reader = Callable[[np.ndarray, np.ndarray], Batch]


@dataclass
class Shard:
    """Segments with different contents, end to end in ``text``; ``doc`` is the smallest document that has each."""

    text: np.ndarray
    size: np.ndarray
    doc: np.ndarray


#: Gives for a shard the segment, first unit and number of units of each run that a smaller document covers.
Settle = Callable[[Shard], tuple[np.ndarray, np.ndarray, np.ndarray]]


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, copy``: every document whose whole text a smaller doc_id has too. Told apart by a 64-bit hash and length."""
    first = (
        docs.groupBy(F.xxhash64("text").alias("print"), F.length("text").alias("size"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return docs.where("doc_id is not null").select("doc_id").join(first, "doc_id", "left_anti").distinct().withColumn("copy", F.lit(True))


def recurring_spans(
    docs: DataFrame, copies: DataFrame, windows: Windows, read: Reader, settle: Settle, shard_bytes: int
) -> DataFrame:
    """``doc_id, spans``: for documents that are no later copies, packed pairs (first unit, number of units) of int32
    that are covered by windows which a smaller doc_id has too. Spans may overlap. ``docs`` has doc_id and text.
    An owner settles ``shard_bytes`` of segments at a time, more only if one key has more."""
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.join(copies.hint("shuffle_hash"), "doc_id", "left").where("copy is null")
    shared = (
        docs.select("doc_id", "text")
        .mapInArrow(lambda batches: _ask(batches, windows, read, slots), ASKED)
        .repartitionById(slots, "slot")
        .mapInArrow(_find_shared, SHARED)
        .groupBy("doc_id")
        .agg(F.collect_list("keys").alias("keys"))
    )
    # Filters on the joined columns would reach below the shuffle of the texts, which could then not be used again for
    # the result. So the tasks themselves pass over documents without shared keys.
    return (
        docs.select("doc_id", "text")
        .join(shared.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(lambda batches: _send(batches, windows, read, slots), SENT)
        .repartitionById(slots, "slot")
        .mapInArrow(lambda batches: _settled(batches, settle, shard_bytes), SPANS)
        .groupBy("doc_id")
        .agg(F.collect_list("spans").alias("spans"))
    )


def _small(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys) >> np.uint64(32)).astype(np.uint32)


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    """Owner of each key. The low bits decide, and the high bits are sent."""
    return ((mixed(keys) & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int32)


def _batch_segments(batch: pa.RecordBatch, windows: Windows, read: Reader):
    batch = batch.filter(batch.column("doc_id").is_valid())
    ids = batch.column("doc_id").to_numpy()
    read_batch = read(*text_bytes(batch.column("text")))
    return ids, read_batch, segments(read_batch.units, read_batch.ends, windows)


def _ask(batches: Iterator[pa.RecordBatch], windows: Windows, read: Reader, slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, _, found = _batch_segments(batch, windows, read)
        docs = ids[found.doc]
        order = np.lexsort((docs, found.key))
        keys, docs = found.key[order], docs[order]
        keep = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))[: len(keys)]
        keys, docs = keys[keep], docs[keep]
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        several = ~first
        several[:-1] |= ~first[1:]
        for known, which in ((False, first), (True, several)):
            k, d = keys[which], docs[which]
            slot = _slot(k, slots)
            # Within a slot by document, for the network's compression and the reply.
            order = np.lexsort((d, slot))
            k, d, slot = _small(k)[order], d[order], slot[order]
            owners, ends = grouped(slot)
            yield pa.record_batch(
                [pa.array(owners, pa.int32()), pa.array(np.full(len(owners), known)), packed(d, ends), packed(k, ends)],
                ["slot", "known", "docs", "keys"],
            )


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, keys = [], []
    for batch in batches:
        for known, d, k in zip(*(batch.column(c).to_pylist() for c in ("known", "docs", "keys")), strict=True):
            d, k = np.frombuffer(d, np.int64), np.frombuffer(k, np.uint32)
            if known:
                yield _by_document(d, k)
            else:
                docs.append(d)
                keys.append(k)
    if keys:
        docs, keys = np.concatenate(docs), np.concatenate(keys)
        order = np.argsort(keys)
        docs, keys = docs[order], keys[order]
        again = np.append(False, keys[1:] == keys[:-1])
        again[:-1] |= again[1:].copy()
        docs, keys = docs[again], keys[again]
        order = np.argsort(docs, kind="stable")
        yield _by_document(docs[order], keys[order])


def _by_document(docs: np.ndarray, values: np.ndarray, name: str = "keys") -> pa.RecordBatch:
    ids, ends = grouped(docs)
    return pa.record_batch([pa.array(ids, pa.int64()), packed(values, ends)], ["doc_id", name])


def _send(batches: Iterator[pa.RecordBatch], windows: Windows, read: Reader, slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch.column("keys").is_valid())
        ids, texts, found = _batch_segments(batch, windows, read)
        keys, _ = text_bytes(batch.column("keys").flatten())
        shared = np.unique(np.frombuffer(keys.tobytes(), np.uint32))
        small = _small(found.key)
        found, small = found.take(wanted := np.isin(small, shared)), small[wanted]
        if not len(small):
            continue
        doc = ids[found.doc]
        start = found.start - np.concatenate(([0], texts.ends))[found.doc]
        at, size = texts.byte_ranges(found.start, found.length)
        content = run_hashes(texts.text, at, size)
        slot = _slot(found.key, slots)
        # The smallest document with each content speaks for it; the others are covered by that one.
        order = np.lexsort((doc, content))
        content, doc_by = content[order], doc[order]
        _, ends = grouped(content)
        smallest = np.repeat(doc_by[np.concatenate(([0], ends[:-1]))], np.diff(ends, prepend=0))
        covered, order = order[doc_by > smallest], order[doc_by == smallest]
        order = order[np.lexsort((doc[order], slot[order]))]
        for which, with_text in ((order, True), (covered[np.argsort(slot[covered], kind="stable")], False)):
            owners, ends = grouped(slot[which])
            sizes = size[which] if with_text else np.zeros(len(which), np.int64)
            text = texts.text[slices(at[which], sizes)]
            text_ends = np.cumsum(sizes)[ends - 1] if len(ends) else ends
            yield pa.record_batch(
                [pa.array(owners, pa.int32()), packed(doc[which], ends), packed(start[which].astype(np.int32), ends),
                 packed(found.length[which].astype(np.int32), ends), packed(sizes.astype(np.int32), ends),
                 packed(small[which], ends), packed(text, text_ends)],
                ["slot", "docs", "starts", "lengths", "sizes", "keys", "text"],
            )


def _settled(batches: Iterator[pa.RecordBatch], settle: Settle, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    parts: list[list[np.ndarray]] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names[1:]), strict=True):
            doc, start, length, size, key, text = (
                np.frombuffer(x, t) for x, t in zip(row, ("i8", "i4", "i4", "i4", "u4", "u1"), strict=True)
            )
            if len(text):
                parts.append([doc, start, length, size, key, text])
            else:
                yield _spans(doc, start, length)
    if not parts:
        return
    doc, start, length, size, key, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    parts.clear()
    size = size.astype(np.int64)
    at = np.cumsum(size) - size
    order = np.lexsort((doc, content := run_hashes(text, at, size), key))
    doc, start, length, size, key, at, content = (x[order] for x in (doc, start, length, size, key, at, content))
    # One entry for each content, held by its smallest document, perhaps at several places.
    new = np.append(True, (content[1:] != content[:-1]) | (key[1:] != key[:-1]))
    entry = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    holds = doc == doc[first][entry]
    yield _spans(doc[~holds], start[~holds], length[~holds])
    doc, start, entry = doc[holds], start[holds], entry[holds]
    holders = np.bincount(entry)
    holder = np.cumsum(holders) - holders
    key, size, at = key[first], size[first], at[first]
    # Shards end between keys.
    _, key_ends = grouped(key)
    bytes_by = np.concatenate(([0], np.cumsum(size)))
    low = 0
    while low < len(key):
        last = np.searchsorted(bytes_by[key_ends], bytes_by[low] + shard_bytes, "right") - 1
        high = int(key_ends[max(last, np.searchsorted(key_ends, low, "right"))])
        shard = Shard(text[slices(at[low:high], size[low:high])], size[low:high], doc[holder[low:high]])
        of, first_unit, units = settle(shard)
        times = holders[low:high][of]
        place = slices(holder[low:high][of], times)
        yield _spans(doc[place], start[place] + np.repeat(first_unit, times), np.repeat(units, times))
        low = high


def _spans(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(doc, kind="stable")
    pairs = np.stack((start[order], length[order]), axis=1).astype(np.int32)
    ids, ends = grouped(doc[order])
    return pa.record_batch([pa.array(ids, pa.int64()), packed(pairs.reshape(-1), ends * 2)], ["doc_id", "spans"])


def covered_units(spans: list[bytes] | None, n_units: int) -> np.ndarray:
    """Which of a document's units its packed spans cover."""
    pairs = np.frombuffer(b"".join(spans or []), np.int32).reshape(-1, 2)
    pairs = pairs[pairs[:, 0] < n_units]
    edges = np.zeros(n_units + 1, np.int64)
    np.add.at(edges, pairs[:, 0], 1)
    np.add.at(edges, np.minimum(pairs[:, 0] + pairs[:, 1], n_units), -1)
    return np.cumsum(edges[:-1]) > 0
