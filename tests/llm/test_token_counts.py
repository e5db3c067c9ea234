"""Token counts equal those of the tokenizer itself, and stored counts are not made again."""

import os
from functools import cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixlake.llm import token_counts
from pixlake.sources.tables import read_table

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.TOKENIZER_FILE)
ODD = ["", " ", "a  b\t\nc", "<|endoftext|>", "x<|endoftext|> <|ENDOFTEXT|>", "don't  stop", "e\ń é", "ΑΣ ΑΣ", "日本語 " * 500, "a" * 3000, "İI ß 🙂\x00\x1c\x85"]


@cache
def tokenizer(file: str = FILE) -> Tokenizer:
    return Tokenizer.from_file(file)


def direct(text: str | None) -> int:
    return len(tokenizer().encode(text or "", add_special_tokens=False).ids)


def stored(spark, cache) -> int:
    return spark.read.option("recursiveFileLookup", "true").schema(token_counts.CACHE_SCHEMA).parquet(cache).count()


@pytest.mark.parametrize("chunk", [5, 100, token_counts.CHUNK])
def test_pieces_have_the_tokens_of_the_whole(chunk):
    texts = [" ".join(ODD), *ODD]
    assert token_counts.count_tokens(texts, FILE, chunk) == [direct(t) for t in texts]


def test_all_documents(spark, sf_small, scratch_dir):
    docs = read_table(spark, sf_small, "documents")
    found = {r.doc_id: tuple(r)[1:] for r in token_counts.document_token_counts(spark, sf_small, cache_dir=scratch_dir).collect()}
    assert found == {r.doc_id: (len((r.text or "").encode()), direct(r.text), direct(r.text) > 2048) for r in docs.collect()}


def test_each_text_is_encoded_once(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate([*ODD, *ODD, None])] + [(0, "twice"), (0, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit(1), "n_tokens": F.lit("old")})
    found = token_counts.with_token_counts(docs, scratch_dir, FILE)
    assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == sorted((i, direct(t)) for i, t in rows)
    assert found.columns == ["doc_id", "text", "digest", "n_tokens"]
    n = stored(spark, scratch_dir)
    assert n == len(set(ODD)) + 1
    more = docs.union(docs.limit(1).withColumn("text", F.lit("a new text")))
    assert token_counts.with_token_counts(more, scratch_dir, FILE).count() == len(rows) + 1
    assert stored(spark, scratch_dir) == n + 1
    assert token_counts.with_token_counts(docs.limit(0), scratch_dir, FILE).count() == 0


def test_another_tokenizer_has_its_own_counts(spark, scratch_dir):
    docs = spark.createDataFrame([("Hello World",)], "text string")
    other = os.path.join(os.path.dirname(FILE), "byte_bpe_50k.json")
    for file in (FILE, other):
        expected = len(tokenizer(file).encode("Hello World", add_special_tokens=False).ids)
        assert token_counts.with_token_counts(docs, scratch_dir, file).first().n_tokens == expected
    assert stored(spark, scratch_dir) == 2
