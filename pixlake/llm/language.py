"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds one bit per language. The bits that all slots of an n-gram share name, in one look-up, every
language that has the n-gram. A text's n-grams are counted per language, corrected for the hits that a filter of that
fill gives by chance, and the language with the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixlake.llm.columns import text_bytes
from pixlake.llm.windows import mixed
from pixlake.sources.tables import read_table

#: Bytes in an n-gram, slots in the filter and slots looked up for an n-gram.
GRAM = 4
SLOTS = 1 << 19
HASHES = 3
#: n-grams looked up at once.
BLOCK = 1 << 20
#: Labelled documents that the filter is learned from, for each language.
SAMPLE = 1_000
#: An n-gram goes in for the languages with this share of its frequency, and only if it was seen so often.
SHARE = 0.3
SEEN = 3
UNKNOWN = "und"
#: ASCII without letters counts as a space; other bytes stay.
_LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


@dataclass
class LanguageFilter:
    languages: list[str]
    #: Slots x bytes of language bits.
    bits: np.ndarray

    def chance(self) -> np.ndarray:
        """Share of unknown n-grams that hit each language."""
        flags = np.unpackbits(self.bits, axis=1, bitorder="little")[:, : len(self.languages)]
        return flags.mean(0) ** HASHES


def gram_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index of the text and number of each n-gram of lower-cased texts, at most ``BLOCK`` at a time; long texts go over several
    blocks. n-grams of spaces alone are left out."""
    text, ends = text_bytes(pc.utf8_lower(column))
    for start in range(0, len(text) - GRAM + 1, BLOCK):
        part = _LETTERS[text[start : start + BLOCK + GRAM - 1]]
        grams = np.ndarray((len(part) - GRAM + 1,), "<u4", part, strides=(1,)).copy()
        at = np.arange(start, start + len(grams))
        doc = np.searchsorted(ends, at, "right")
        keep = (grams != 0x20202020) & (at + GRAM <= ends[doc])  # not those that reach into the next text
        yield doc[keep], grams[keep]


def gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts together, and how often each occurs."""
    every, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for _, grams in gram_blocks(column):
        found, n = np.unique(grams, return_counts=True)
        every, place = np.unique(np.concatenate((every, found)), return_inverse=True)
        counts = np.bincount(place, np.concatenate((counts, n)), len(every)).astype(np.int64)
    return every, counts


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    h = mixed(grams.astype(np.uint64))
    for k in range(HASHES):
        yield ((h >> np.uint64(20 * k)) % np.uint64(SLOTS)).astype(np.int64)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Filter of the languages in ``labelled`` (doc_id, text, lang), from up to ``sample`` whole texts of each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and text is not null")
    # The ids are chosen first, so that only the chosen texts leave the scan.
    chosen = known.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= sample).select("doc_id", "lang").distinct()
    table = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang").toArrow().combine_chunks()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = []
    for language in languages:
        texts = pa.concat_arrays(table.filter(pc.equal(table["lang"], language))["text"].chunks)
        counts.append(gram_counts(texts))
    every = np.unique(np.concatenate([g for g, _ in counts])) if counts else np.empty(0, np.uint32)
    seen = np.zeros((len(languages), len(every)))
    for row, (grams, n) in zip(seen, counts, strict=True):
        row[np.searchsorted(every, grams)] = n
    rate = seen / np.maximum(seen.sum(1, keepdims=True), 1)
    chosen = (seen >= SEEN) & (rate >= SHARE * rate.sum(0))
    bits = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    for i, which in enumerate(chosen):
        for slots in _slots(every[which]):
            bits[slots, i // 8] |= np.uint8(1 << i % 8)
    return LanguageFilter(languages, bits)


def classify(column: pa.Array, model: LanguageFilter) -> tuple[list[str], list[float]]:
    """Language and score (its share of the corrected counts) of each text; ``und`` with 0 if it is NULL or has no letter."""
    n, found = np.zeros(len(column)), np.zeros((len(model.languages), len(column)))
    for doc, grams in gram_blocks(column):
        hits = np.full((len(grams), model.bits.shape[1]), 255, np.uint8)
        for slots in _slots(grams):
            hits &= model.bits[slots]
        n += np.bincount(doc, minlength=len(column))
        for i, row in enumerate(found):
            row += np.bincount(doc[(hits[:, i // 8] >> (i % 8)) & 1 == 1], minlength=len(column))
    chance = model.chance()[:, None]
    votes = (np.maximum(found - n * chance, 0) / np.maximum(1 - chance, 1e-9)).T
    has_letter = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
    total = votes.sum(1)
    best = votes.argmax(1) if model.languages else np.zeros(len(column), np.int64)
    names = [model.languages[b] if known and model.languages else UNKNOWN for b, known in zip(best, has_letter, strict=True)]
    top = votes.max(1, initial=0)
    return names, np.where(has_letter & (total > 0), top / np.maximum(total, 1e-9), 0.0).tolist()


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(batch.column("text"), model)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents, which the filter never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out()))
    return with_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
