"""How the sources of a language differ in their use of words.

A first pass over the texts finds the terms that enough documents of a language hold. They are put into minimal perfect
hashes, shard by shard, and broadcast. A second pass counts every occurrence again by adding to dense arrays, one slot a
term, so that only numbers are shuffled. All figures are whole numbers and exact.
"""

from __future__ import annotations

import pickle
import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixlake.llm.perfect_hash import PerfectHash, term_hashes
from pixlake.llm.terms import blocks, counted_pairs, terms
from pixlake.sources.tables import ensure_checkpoint_dir, read_table, shared_work_dir

#: A term counts if at least so many documents of the language hold it.
MIN_DOCUMENTS = 30
#: Added to every count, so that no share is zero.
PRIOR = 5
#: Shares are given in parts of this number.
SCALE = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50

#: Terms in one perfect hash, about.
SHARD_TERMS = 1 << 16
#: Bytes of perfect hashes broadcast at once. A larger vocabulary is counted in several passes over the texts.
BROADCAST_BYTES = 128 << 20
#: Slots that a task counts in before it hands its counts to Spark.
TASK_SLOTS = 1 << 23
#: Shares held at once when sources are compared.
COMPARED_CELLS = 1 << 22

_INSIDE = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def _inside(text: np.ndarray) -> np.ndarray:
    return _INSIDE[text]


def _shard(hashes, n_shards: int):
    return (hashes >> np.uint64(33)) % np.uint64(n_shards)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``lang, term, hash, n_docs``: documents of a language that hold a term, in parts to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            langs = coded.indices.to_numpy()
            long_row, seen = -1, set()
            for first, text, ends in blocks(batch.column("text"), _inside):
                doc, values = terms(text, ends, _inside)
                doc, code, _, names = counted_pairs(doc, values)
                if len(ends) == 1:  # maybe one of several parts of a long text, whose terms count once
                    if first != long_row:
                        long_row, seen = first, set()
                    listed = names.to_pylist()
                    new = np.array([listed[c] not in seen for c in code], bool)
                    doc, code = doc[new], code[new]
                    seen.update(listed[c] for c in code)
                if not len(code):
                    continue
                n = len(names)
                pairs, counts = np.unique(langs[first + doc].astype(np.int64) * n + code, return_counts=True)
                found = names.take(pa.array(pairs % n))
                columns = [coded.dictionary.take(pa.array(pairs // n)), found.cast(pa.string()), pa.array(term_hashes(found).view(np.int64)), pa.array(counts)]
                yield pa.record_batch(columns, ["lang", "term", "hash", "n_docs"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, term string, hash long, n_docs long")


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, hash`` of every term that at least ``min_documents`` documents of the language hold."""
    found = document_frequencies(docs).groupBy("lang", "term", "hash").agg(F.sum("n_docs").alias("n_docs"))
    return found.where(F.col("n_docs") >= min_documents).select("lang", "term", "hash")


def perfect_hashes(kept: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """``lang, n_shards, shard, n_terms, packed``: one pickled perfect hash for each shard of a language's terms."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("n_shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.shiftrightunsigned("hash", 33) % F.col("n_shards"))

    def build(table: pa.Table) -> pa.Table:
        made = PerfectHash.of(pa.concat_arrays(table["term"].cast(pa.binary()).chunks))
        keys = [table[c][:1].combine_chunks() for c in ("lang", "n_shards", "shard")]
        return pa.table([*keys, pa.array([len(made)]), pa.array([pickle.dumps(made)])], ["lang", "n_shards", "shard", "n_terms", "packed"])

    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, n_shards long, shard long, n_terms long, packed binary")


def _rounds(hashes: DataFrame, limit: int) -> Iterator[list]:
    """The perfect hashes in groups of at most ``limit`` bytes, at least one; an empty group if there are none."""
    group, size = [], 0
    for row in hashes.toLocalIterator():
        if group and size + len(row.packed) > limit:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(row.packed)
    yield group


class _Slots:
    """Dense counts of one task, an array for each source and shard."""

    def __init__(self) -> None:
        self.counts: dict[tuple[str, str, int], np.ndarray] = {}
        self.size = 0

    def add(self, lang: str, source: str, shard: int, slot: np.ndarray, n: np.ndarray, size: int) -> None:
        key = lang, source, shard
        if key not in self.counts:
            self.counts[key] = np.zeros(size, np.int64)
            self.size += size
        self.counts[key][slot] += n

    def taken(self) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), counts in self.counts.items():
            slot = np.flatnonzero(counts)
            columns = [pa.array([v] * len(slot), t) for v, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
            yield pa.record_batch([*columns, pa.array(slot), pa.array(counts[slot])], ["lang", "source", "shard", "slot", "n"])
        self.__init__()


def recount(docs: DataFrame, shards: Iterable) -> DataFrame:
    """``lang, source, shard, slot, n``: occurrences of the terms in some perfect hashes, in parts to be added up."""
    shared = docs.sparkSession.sparkContext.broadcast([(r.lang, r.n_shards, r.shard, r.packed) for r in shards])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, list] = {}
        for lang, n_shards, shard, packed in shared.value:
            index.setdefault(lang, []).append((n_shards, shard, pickle.loads(packed)))
        slots = _Slots()
        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            groups = {g: i for i, g in enumerate(dict.fromkeys(zip(langs, sources, strict=True)))}
            group = np.array([groups[g] for g in zip(langs, sources, strict=True)], np.int64)
            listed = list(groups)
            for first, text, ends in blocks(batch.column("text"), _inside):
                doc, values = terms(text, ends, _inside)
                which, code, n, names = counted_pairs(group[first + doc], values)
                hashes = term_hashes(names)
                start = np.searchsorted(which, np.arange(len(listed) + 1))
                for lang in {listed[g][0] for g in np.unique(which)} & set(index):
                    for n_shards, shard, perfect in index[lang]:
                        slot = np.full(len(names), -1)
                        mine = np.flatnonzero(_shard(hashes, n_shards) == shard)
                        slot[mine] = perfect.slots(names.take(pa.array(mine)), hashes[mine])
                        for g, (of, source) in enumerate(listed):
                            part = slice(start[g], start[g + 1])
                            found = slot[code[part]]
                            if of == lang and (found >= 0).any():
                                slots.add(lang, source, shard, found[found >= 0], n[part][found >= 0], len(perfect))
                if slots.size > TASK_SLOTS:
                    yield from slots.taken()
        yield from slots.taken()

    return docs.mapInArrow(run, "lang string, source string, shard long, slot long, n long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), exact by long division for totals below 9e15."""
    if len(totals) and totals.max() > 9_000_000_000_000_000:
        raise OverflowError("too many words for exact shares")
    whole, left = np.divmod(counts, totals)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, totals)
        whole = whole * 1000 + digit
    return whole + 1


def _compared(table: pa.Table) -> pa.Table:
    """Differences between the sources of a language over one shard of its terms.

    Rows with slot -1 name the sources and hold the sums of their counts; the others hold counts above zero.
    """
    table = table.sort_by([("slot", "ascending"), ("source", "ascending")]).combine_chunks()
    slot, n = table["slot"].to_numpy(), table["n"].to_numpy()
    n_sources = int(np.searchsorted(slot, 0))
    sources = table["source"][:n_sources].combine_chunks()
    n_terms, vocabulary = table["n_terms"][0].as_py(), table["vocabulary"][0].as_py()
    source = pa.compute.index_in(table["source"], value_set=sources).to_numpy()
    totals = n[:n_sources] + PRIOR * vocabulary
    apart = np.zeros((n_sources, n_sources), np.int64)
    best: list[tuple[np.ndarray, ...]] = []
    width = max(1, COMPARED_CELLS // n_sources)
    for low in range(0, n_terms, width):
        high = min(low + width, n_terms)
        part = slice(*np.searchsorted(slot, [low, high]))
        counts = np.zeros((n_sources, high - low), np.int64)
        counts[source[part], slot[part] - low] = n[part]
        p = shares(counts + PRIOR, totals[:, None])
        q = shares(counts.sum(0) + PRIOR, np.int64(n[:n_sources].sum() + PRIOR * vocabulary)[None])
        for i in range(n_sources):
            apart[i] += np.abs(p - p[i]).sum(1)
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = (p[i] - q)[more]
            if len(more) > TOP_TERMS:  # with all ties of the last place
                keep = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                more, value = more[keep], value[keep]
            best.append((np.full(len(more), i), more + low, value))
    i, j = np.nonzero(~np.eye(n_sources, dtype=bool))
    found, at, value = (np.concatenate([[], *c]).astype(np.int64) for c in zip(*best, strict=True)) if best else (np.empty(0, np.int64),) * 3
    length = len(i) + len(found)
    return pa.table(
        {
            "lang": table["lang"][:1].combine_chunks().take(pa.array(np.zeros(length, np.int64))),
            "source": sources.take(pa.array(np.concatenate((i, found)))),
            "other": pa.concat_arrays([sources.take(pa.array(j)), pa.nulls(len(found), pa.string())]),
            "shard": table["shard"][:1].combine_chunks().take(pa.array(np.zeros(length, np.int64))),
            "slot": np.concatenate((np.full(len(i), -1), at)),
            "value": np.concatenate((apart[i, j], value)),
        }
    )


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """How far each source of a language is from its other sources, and which terms it uses more than the language does.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty text in all three, other columns are ignored.
    Terms are runs of letters and non-ASCII characters, with only A-Z in lower case. A term's share in a group is
    1 + floor(10^9 (count + 5) / (all counts + 5 terms)). Gives ``lang, source, part, item, value, rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of the differences of all shares;
    * part ``term``: ``item`` is one of up to 50 terms whose share is above the language's, ``value`` by how much.

    Ranks count from the largest value, ties from the smallest item. Every row counts, repeated rows too.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    work = shared_work_dir(spark, "source-divergence")
    hashes_path, counts_path = posixpath.join(work, "hashes"), posixpath.join(work, "counts")
    # Written once: the first pass over the texts is not repeated, and a lost executor loses no part of it.
    perfect_hashes(frequent_terms(docs, min_documents).checkpoint()).write.parquet(hashes_path)
    hashes = spark.read.parquet(hashes_path)
    for i, group in enumerate(_rounds(hashes, broadcast_bytes)):
        recount(docs, group).write.parquet(posixpath.join(counts_path, f"round={i}"))
    counts = spark.read.parquet(counts_path).groupBy("lang", "shard", "source", "slot").agg(F.sum("n").alias("n"))

    sizes = hashes.select("lang", "shard", "n_terms")
    vocabulary = sizes.groupBy("lang").agg(F.sum("n_terms").alias("vocabulary"))
    totals = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    # A language without frequent terms has no shard; its sources are compared over none.
    named = totals.join(vocabulary, "lang", "left").join(sizes, "lang", "left").select(
        "lang", F.coalesce("shard", F.lit(0)).alias("shard"), "source", F.lit(-1).cast("long").alias("slot"), F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"),
    )
    cells = named.unionByName(counts, allowMissingColumns=True)
    schema = "lang string, source string, other string, shard long, slot long, value long"
    found = cells.groupBy("lang", "shard").applyInArrow(_compared, schema).checkpoint()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, shard, packed in zip(*(batch.column(c).to_pylist() for c in ("lang", "shard", "packed")), strict=True):
                names = pickle.loads(packed).keys.cast(pa.string())
                columns = [pa.array([lang] * len(names)), pa.array([shard] * len(names)), pa.array(np.arange(len(names))), names]
                yield pa.record_batch(columns, ["lang", "shard", "slot", "item"])

    names = hashes.mapInArrow(keys, "lang string, shard long, slot long, item string")
    pairs = found.where("slot < 0").groupBy("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    more = found.where("slot >= 0").join(names, ["lang", "shard", "slot"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    )


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`source_divergence` of all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
