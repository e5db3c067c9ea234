"""Minimal perfect hashes: n known terms map to the slots 0 to n - 1, and stored keys tell all other terms apart.

Terms are placed level by level. On each level a term takes the bit that its hash names if no other term wants the same
bit; the others go on to the next level. A term's slot is the number of taken bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixlake.llm.columns import text_bytes
from pixlake.llm.windows import mixed, run_hashes

#: Bits on a level for each term that is still to be placed.
ROOM = 2
#: Levels before the few terms left, whose hashes are all equal, are kept in a plain dictionary.
LEVELS = 40
#: Added to a hash before it is mixed, one for each level.
_STEPS = np.arange(1, LEVELS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def term_hashes(terms: pa.BinaryArray) -> np.ndarray:
    """64-bit hash of each term."""
    data, ends = text_bytes(terms)
    start = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
    return run_hashes(data, start, ends - start) if len(ends) else np.empty(0, np.uint64)


def _places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mixed(hashes + _STEPS[level]) % np.uint64(bits)).astype(np.int64)


@dataclass
class PerfectHash:
    #: Taken bits of each level in 64-bit words, and the slots given out before each word.
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    #: The terms in slot order.
    keys: pa.BinaryArray = field(default_factory=lambda: pa.array([], pa.binary()))
    rest: dict[bytes, int] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.keys)

    @classmethod
    def of(cls, terms: pa.BinaryArray) -> PerfectHash:
        """A perfect hash of distinct terms."""
        hashes, left = term_hashes(terms), np.arange(len(terms))
        made, order, given = cls(), [], 0
        while len(left) and len(made.levels) < LEVELS:
            words = -(-ROOM * len(left) // 64)
            place = _places(hashes[left], len(made.levels), words * 64)
            alone = np.bincount(place, minlength=words * 64) == 1
            taken = np.packbits(alone, bitorder="little").view(np.uint64)
            before = given + np.concatenate(([0], np.cumsum(np.bitwise_count(taken), dtype=np.int64)))[:-1]
            made.levels.append((taken, before))
            placed = alone[place]
            order.append(left[placed][np.argsort(place[placed])])
            given += int(placed.sum())
            left = left[~placed]
        made.rest = {terms[int(i)].as_py(): given + n for n, i in enumerate(left)}
        made.keys = terms.take(pa.array(np.concatenate([*order, left]).astype(np.int64)))
        return made

    def slots(self, terms: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Slot of each term, or -1 if it isn't one of the keys."""
        found, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (taken, before) in enumerate(self.levels):
            place = _places(hashes[left], level, len(taken) * 64)
            word, bit = taken[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[place >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        for i in left if self.rest else ():
            found[i] = self.rest.get(terms[int(i)].as_py(), -1)
        maybe = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[maybe])), terms.take(pa.array(maybe))).to_numpy(zero_copy_only=False)
        found[maybe[~same]] = -1
        return found
