"""Byte-level BPE: texts to token ids and back, with the rank files and split pattern of a public tokenizer.

Merges never cross the boundaries of the split pattern. A long text is therefore cut into overlapping chunks; each
overlap is pre-tokenised from both sides until the boundaries agree, and the text is cut there. The pieces are then
encoded by themselves, on several threads if asked, and their ids are simply joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pixlake.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a chunk, and how far each looks into its neighbour at first.
CHUNK = 50_000
OVERLAP = 200


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _resynchronised(text: str, near: int, overlap: int, pattern: regex.Pattern) -> int | None:
    """A boundary after ``near`` that pre-tokenising from two different places agrees on; None if there is none so near."""
    end = near + overlap
    left, right = ({m.end() for m in pattern.finditer(text, start, end)} for start in (max(0, near - overlap), near))
    # The last match may go on behind the overlap. White space before the cut could match differently at a text's end.
    return min((b for b in left & right if b < end and not text[b - 1].isspace() and text[b].isspace()), default=None)


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """``text`` cut at true pre-token boundaries into pieces of about ``chunk`` characters."""
    if len(text) <= chunk:
        return [text]
    pattern = regex.compile(PATTERN)
    cuts = [0]
    while (near := cuts[-1] + chunk) < len(text):
        reach, cut = overlap, None
        while cut is None and near + reach < len(text):
            cut = _resynchronised(text, near, reach, pattern)
            reach *= 2
        if cut is None:
            break
        cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode(text: str | None, rank_file: str, threads: int = 1) -> list[int]:
    """Token ids of a text; NULL encodes as the empty text."""
    parts = pieces(text or "")
    if len(parts) == 1:
        return encoding(rank_file).encode_ordinary(parts[0])
    return [i for ids in encoding(rank_file).encode_ordinary_batch(parts, num_threads=threads) for i in ids]


def decode(ids: list[int], rank_file: str) -> bytes:
    """The bytes of all tokens, one after the other. A part of the ids may begin or end inside a character."""
    return encoding(rank_file).decode_bytes(ids)


def _shipped(spark: SparkSession, tokenizer_dir: str | None) -> str:
    """Send the rank file (below 1 MB) to all executors; gives the name under which they find it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark.sparkContext.addFile(posixpath.join(folder, RANK_FILE))
    return RANK_FILE


def _id_column(texts: pa.Array, rank_file: str) -> pa.Array:
    """Token ids of each text. Each list of Python numbers is packed at once, as it takes several times a text's memory."""
    return pa.array([np.array(encode(t.as_py(), rank_file), np.int32) for t in texts], pa.list_(pa.int32()))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int). Replaces a column of that name; needs ``text``, where NULL has no tokens.

    ``tokenizer_dir`` holds the rank file; the environment variable TOKENIZER_DIR is the default.
    """
    name = _shipped(docs.sparkSession, tokenizer_dir)
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = SparkFiles.get(name)
        for batch in batches:
            yield batch.append_column("token_ids", _id_column(batch.column("text"), ranks))

    ids = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(run, T.StructType([*docs.schema, ids]))


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, a digest of their ids and one of the bytes that they decode to."""
    name = _shipped(spark, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = SparkFiles.get(name)
        numbers = [str(i) for i in range(encoding(ranks).n_vocab)]
        for batch in batches:
            out = []
            for text in batch.column("text"):
                ids = encode(text.as_py(), ranks)
                listed = ",".join(map(numbers.__getitem__, ids)).encode()
                out.append((len(ids), *(hashlib.sha256(x).hexdigest() for x in (listed, decode(ids, ranks)))))
            if out:
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
