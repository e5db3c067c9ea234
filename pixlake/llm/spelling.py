"""Spelling variants: words that differ by a single edit, and the common form that each rare one leads to.

Two words differ by one inserted, deleted or replaced code point exactly if their common prefix and suffix together reach
the longer word's length minus one. Blocks of words, padded to matrices of code points, are compared that way. An edit lies
in one quarter of a word and leaves the rest alone, so only words with three equal quarters are put into one block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.llm.terms import blocks, counted_pairs, terms
from pixlake.sources.tables import ensure_checkpoint_dir, read_table

#: Shortest word in code points, and how often it must occur.
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least so many times as common as its variant.
FORM_RATIO = 5
#: One in so many words of a document loses a code point before words are counted.
DROPPED_ONE_IN = 199

QUARTERS = 4
#: Words of one key that are compared in one place. More are dealt over pairs of parts.
TILE = 2_048
#: Rows and columns of a block pair, and the most code points that it may compare.
BLOCK = 64
BLOCK_CODES = 1 << 22


def _inside(text: np.ndarray) -> np.ndarray:
    """A-Z, a-z, and U+00C0 to U+00FF: the two-byte characters that begin with C3."""
    lead = text == 0xC3
    lead[1:] |= lead[:-1].copy()
    return lead | ((text | 32) - np.uint8(97) < 26)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of words with at least ``MIN_LENGTH`` code points, in parts to be added up.

    Of every ``DROPPED_ONE_IN`` th word of a document, chosen by a checksum of ``<doc_id>:<word>``, one code point is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.string()).fill_null("").to_pylist()
            start = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.int64)
            for first, text, ends in blocks(batch.column("text"), _inside):
                doc, values = terms(text, ends, _inside)
                long = pc.greater_equal(pc.utf8_length(values.cast(pa.string())), MIN_LENGTH).to_numpy(zero_copy_only=False)
                doc, code, n, names = counted_pairs(doc[long], values.filter(pa.array(long)))
                listed = names.to_pylist()
                sums = np.fromiter(map(zlib.crc32, map(listed.__getitem__, code.tolist()), start[first + doc].tolist()), np.int64, len(code))
                dropped = sums % DROPPED_ONE_IN == 0
                whole = np.bincount(code[~dropped], n[~dropped], len(names)).astype(np.int64)
                shorter = []
                for c, checksum in zip(code[dropped].tolist(), sums[dropped].tolist(), strict=True):
                    word = listed[c].decode()
                    at = checksum % len(word)
                    shorter.append(word[:at] + word[at + 1 :])
                words = pa.concat_arrays([names.cast(pa.string()), pa.array(shorter, pa.string())])
                yield pa.record_batch([words, pa.array(np.concatenate((whole, n[dropped])))], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counted.where((F.col("n") > 0) & (F.length("word") >= MIN_LENGTH))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` of every word that occurs at least ``MIN_COUNT`` times in all texts together."""
    return word_counts(docs).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _keyed(words: DataFrame) -> DataFrame:
    """``shorter, quarter, key`` and the word, for each quarter that an edit may lie in.

    ``shorter`` is the length of the shorter word of a pair, so each word comes once as the longer one and once as not.
    """
    length = F.length("word")
    each = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    each = each.select("*", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1))).alias("quarter"))
    before = F.floor(F.col("shorter") * F.col("quarter") / QUARTERS).cast("int")
    after = F.col("shorter") - F.floor(F.col("shorter") * (F.col("quarter") + 1) / QUARTERS).cast("int")
    ends = F.substring("word", F.lit(1), before), F.substring("word", length - after + 1, after)
    return each.withColumn("key", F.xxhash64("shorter", "quarter", *ends))


def _tiled(keyed: DataFrame, tile: int) -> DataFrame:
    """Words whose key others have too. A key's words above ``tile`` are dealt into parts, and each pair of parts is a tile."""
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / tile).cast("int").alias("parts"), F.count("*").alias("size")).where("size > 1")
    dealt = keyed.join(shared.select("key", "parts"), "key").withColumn("part", F.pmod(F.hash("word"), "parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt.withColumn("_other", other).select(
        "shorter", "quarter", "key", F.least("part", "_other").alias("row"), F.greatest("part", "_other").alias("column"), "part", "word", "n"
    )


def _code_points(words: list[str], width: int, padding: int, reverse: bool) -> np.ndarray:
    """One row of code points a word, filled up with ``padding``."""
    step = -1 if reverse else 1
    matrix = np.full((len(words), width + 1), padding, np.uint32)
    for row, word in zip(matrix, words, strict=True):
        row[: len(word)] = np.frombuffer(word[::step].encode("utf-32-le"), np.uint32)
    return matrix


def _common(left: list[str], right: list[str], width: int, reverse: bool) -> np.ndarray:
    """Length of the common prefix (or suffix) of every word on the left with every word on the right."""
    # Different paddings end each comparison behind the shorter word at the latest.
    a, b = _code_points(left, width, 0x110000, reverse), _code_points(right, width, 0x110001, reverse)
    return (a[:, None, :] != b[None, :, :]).argmax(2)


def near_pairs(rows: dict[str, np.ndarray], left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in two blocks that lie in one tile and differ by one edit, each pair in one of its keys only."""
    a, b = np.arange(left.start, left.stop), np.arange(right.start, right.stop)
    length, shorter, quarter = rows["length"], rows["shorter"][a][:, None], rows["quarter"][a][:, None]
    together = (rows["tile"][a][:, None] == rows["tile"][b]) & (a[:, None] < b)
    # Two parts meet in their own tile; inside a part, words meet where the part meets itself.
    together &= (rows["part"][a][:, None] != rows["part"][b]) | rows["diagonal"][a][:, None]
    together &= np.minimum(length[a][:, None], length[b]) == shorter
    if not together.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    width = int(max(length[a].max(), length[b].max()))
    words = rows["word"][left].tolist(), rows["word"][right].tolist()
    prefix, suffix = _common(*words, width, False), _common(*words, width, True)
    near = together & (prefix + suffix >= np.maximum(length[a][:, None], length[b]) - 1) & (prefix < width)
    owner = np.full(near.shape, QUARTERS)
    for q in range(QUARTERS - 1, -1, -1):
        shares = (prefix >= shorter * q // QUARTERS) & (suffix >= shorter - shorter * (q + 1) // QUARTERS)
        owner[shares] = q
    i, j = np.nonzero(near & (owner == quarter))
    return a[i], b[j]


def _tile_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near pairs in rows that are sorted by tile."""
    rows = {c: table[c].to_numpy() for c in ("shorter", "quarter", "part")}
    rows["word"] = table["word"].to_numpy()
    rows["length"] = pc.utf8_length(table["word"]).to_numpy()
    rows["diagonal"] = table["row"].to_numpy() == table["column"].to_numpy()
    keys = np.stack([table[c].to_numpy() for c in ("shorter", "quarter", "key", "row", "column")])
    rows["tile"] = np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))))
    last_of_tile = np.searchsorted(rows["tile"], rows["tile"], "right")
    found, low = [], 0
    longest = np.maximum.accumulate(rows["length"][::-1])[::-1]
    while low < len(table):
        size = max(1, min(BLOCK, math.isqrt(BLOCK_CODES // int(longest[low] + 1))))
        high = min(low + size, len(table))
        for other in range(low, int(last_of_tile[high - 1]), size):
            found.append(near_pairs(rows, slice(low, high), slice(other, min(other + size, len(table)))))
        low = high
    return tuple(np.concatenate([[], *side]).astype(np.int64) for side in zip(*found, strict=True))


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct words in ``words`` (word, n) that are one edit apart, both ways round."""
    by = ["shorter", "quarter", "key", "row", "column"]
    tiles = _tiled(_keyed(words), tile).repartition(*by).sortWithinPartitions(*by)

    def compare(table: pa.Table) -> pa.RecordBatch:
        a, b = _tile_pairs(table)
        word, near = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
        columns = [table["word"].take(word), table["word"].take(near), table["n"].take(near)]
        return pa.table(columns, ["word", "near", "near_n"]).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last tile may go on in the next batch.
            last = np.ones(len(batch), bool)
            for c in by:
                values = batch.column(c).to_numpy()
                last &= values == values[-1]
            begins = int(np.argmax(last))
            if begins or (waiting and any(waiting[-1].column(c)[-1] != batch.column(c)[0] for c in by)):
                yield from compare(pa.Table.from_batches([*waiting, batch.slice(0, begins)]))
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    return tiles.mapInArrow(run, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the common form that it is probably a misspelling of.

    ``docs`` has ``doc_id`` and ``text``; NULL texts have no words, and repeated rows count each. A word's ``form`` is the most
    frequent word one edit away (ties: the smallest) if that is at least ``FORM_RATIO`` times as frequent, else NULL. ``root``
    is where following the forms ends. Gives ``word, form, root, n, n_near, form_n``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = vocabulary(docs).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.minus_n")).alias("form_n"),
    ).checkpoint()
    # Each form is several times as frequent as the word before it, which bounds the chain. Every join doubles its reach.
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, FORM_RATIO)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`spelling_variants` of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
