"""Terms of a text do not depend on the blocks it is read in, and perfect hashes know exactly their own keys."""

import re

import numpy as np
import pyarrow as pa
import pytest

from pixlake.llm import source_audit
from pixlake.llm.perfect_hash import PerfectHash, term_hashes
from pixlake.llm.terms import blocks, terms

TEXTS = ["One two,two THREE", None, "", "ÀÉ日本 x9y", "a" * 50, "word " * 40, "...", "last"]


@pytest.mark.parametrize("limit", [1, 7, 64, 1 << 20])
def test_terms_in_any_block_size(limit):
    found = []
    for first, text, ends in blocks(pa.array(TEXTS, pa.string()), source_audit._inside, limit):
        doc, values = terms(text, ends, source_audit._inside)
        found += [(first + int(d), v.decode()) for d, v in zip(doc, values.to_pylist(), strict=True)]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    assert found == [(i, w) for i, t in enumerate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]


@pytest.mark.parametrize("n", [0, 1, 2, 100, 20_000])
def test_perfect_hash(n):
    keys = pa.array([f"w{i}".encode() for i in range(n)], pa.binary())
    others = pa.array([f"v{i}".encode() for i in range(1000)], pa.binary())
    made = PerfectHash.of(keys)
    assert sorted(made.slots(keys, term_hashes(keys))) == list(range(n))
    assert made.keys.take(pa.array(made.slots(keys, term_hashes(keys)))).equals(keys)
    assert (made.slots(others, term_hashes(others)) == -1).all()


def test_keys_that_no_level_can_part(monkeypatch):
    keys = pa.array([b"a", b"b", b"c"], pa.binary())
    monkeypatch.setattr("pixlake.llm.perfect_hash.term_hashes", lambda terms: np.zeros(len(terms), np.uint64))
    made = PerfectHash.of(keys)
    assert sorted(made.slots(keys, np.zeros(3, np.uint64))) == [0, 1, 2]
