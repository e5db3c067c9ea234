"""Token counts of texts, from a cache that outlives the job.

A count depends only on the text and the tokenizer. The cache therefore has one row for each digest of a normalised text,
in a folder of its own for each digest of a tokenizer version. Only texts without a stored count are encoded, each once.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.sources.tables import read_table, shared_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: A document with more tokens is over the limit of the models that this tokenizer serves.
TOKEN_LIMIT = 2048

#: Characters encoded at once. A longer text is cut at white space, which separates tokens.
CHUNK = 1 << 18
CACHE_SCHEMA = "digest binary, n_tokens long"


def normalised(text: str) -> Column:
    """A text as far as the tokenizer tells it apart: each run of ASCII white space is one space, NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and of the library's version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()


def pieces(text: str, chunk: int = CHUNK) -> Iterator[str]:
    """``text``, cut at spaces into pieces of at most ``chunk`` characters where it has spaces."""
    start = 0
    while len(text) - start > chunk:
        cut = text.rfind(" ", start + 1, start + chunk)
        cut = cut if cut > 0 else text.find(" ", start + chunk)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_tokens(texts: list[str], path: str, chunk: int = CHUNK) -> list[int]:
    """Tokens of each normalised text, without begin and end tokens."""
    counts = [0] * len(texts)
    waiting: list[tuple[int, str]] = []
    size = 0

    def encode() -> None:
        encoded = _tokenizer(path).encode_batch_fast([piece for _, piece in waiting], add_special_tokens=False)
        for (i, _), found in zip(waiting, encoded, strict=True):
            counts[i] += len(found)
        waiting.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text, chunk):
            if size + len(piece) > chunk:
                encode()
                size = 0
            waiting.append((i, piece))
            size += len(piece)
    encode()
    return counts


def with_token_counts(docs: DataFrame, cache_dir: str, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` (replaced if it's there), the number of tokens in ``text``; NULL counts as empty.

    ``cache_dir`` is a folder that all executors share. Counts missing there are made, each distinct text once, and added.
    Rows may repeat; all keep their own row. Two jobs may fill one cache at the same time: both may then add a text's count.
    """
    spark = docs.sparkSession
    cache = posixpath.join(cache_dir, f"tokenizer={tokenizer_version(tokenizer_file)}")
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    text = normalised("text")
    digest = F.unhex(F.sha2(text, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        path = SparkFiles.get(name)
        for batch in batches:
            counts = count_tokens(batch.column("_text").to_pylist(), path)
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # An empty append makes the folder of a new cache readable.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    # Copies of a text are merged in every task before anything is shuffled.
    distinct = docs.select(digest.alias("digest"), text.alias("_text")).groupBy("digest").agg(F.first("_text").alias("_text"))
    missing = distinct.join(stored.select("digest"), "digest", "left_anti")
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    return docs.drop("n_tokens").withColumn("_digest", digest).join(counts, "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of each document, and whether it is over ``TOKEN_LIMIT``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. Without ``cache_dir``, the cache is a new folder
    under the session's shared one.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = with_token_counts(sized, cache_dir or shared_work_dir(spark, "token-counts"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
