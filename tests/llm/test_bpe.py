"""Byte-level BPE: ids equal those of encoding whole texts, and decoding gives the bytes back."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixlake.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)
ODD = ["", " ", "\n\n  x", "don't  stop\t\n now", "日本語 텍스트 ñ", "🙂" * 50, "a" * 3000, " " * 3000, "x   y", "'s's's", "\x00\x01"]


@pytest.mark.parametrize("seed", range(30))
def test_pieces_are_cut_at_true_boundaries(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "7", "'s", "!", "é", " ", "'re"]) for _ in range(2000))
    parts = bpe.pieces(text, chunk=100, overlap=4)
    whole = bpe.encoding(RANKS)
    assert "".join(parts) == text and len(parts) > 5
    assert [i for p in parts for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)


@pytest.mark.parametrize("text", [*ODD, " ".join(ODD) * 100])
def test_round_trip(text):
    ids = bpe.encode(text, RANKS)
    assert ids == bpe.encoding(RANKS).encode_ordinary(text)
    assert bpe.decode(ids, RANKS) == text.encode()


def test_tokens_column(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, "a b")], "doc_id long, text string").withColumn("token_ids", F.lit("old"))
    assert sorted(len(r.token_ids) for r in bpe.with_tokens(docs).collect()) == [0, 2, 2]
    assert bpe.with_tokens(docs.limit(0)).count() == 0


def test_ids_of_a_batch_take_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(300)])
    expected = [bpe.encode(t.as_py(), RANKS) for t in texts]
    n_ids = sum(map(len, expected))
    assert bpe._id_column(texts, RANKS).to_pylist() == expected
    del expected
    tracemalloc.start()
    bpe._id_column(texts, RANKS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * n_ids
