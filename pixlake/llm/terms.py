"""Taking the terms out of whole texts with numpy, a bounded block of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixlake.llm.columns import text_bytes

#: Bytes handled at once. The temporary arrays take about ten times as much.
BLOCK = 4 << 20

#: Every byte as it is, but A-Z in lower case.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

#: Marks the bytes that belong to terms.
Inside = Callable[[np.ndarray], np.ndarray]


def _cut(data: np.ndarray, low: int, high: int, inside: Inside, limit: int) -> int:
    """Where to end a piece of about ``limit`` bytes, so that no term is cut; ``high`` if there is no such place."""
    while low + limit < high:
        gaps = np.flatnonzero(~inside(data[low : low + limit]))
        if len(gaps):
            return low + int(gaps[-1]) + 1
        limit *= 2
    return high


def blocks(texts: pa.Array, inside: Inside, limit: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in blocks: the row of a block's first text, all bytes with A-Z in lower case, and where each text ends.

    A zero byte follows each text, so that no term reaches into the next one. A text above ``limit`` comes alone, in
    several blocks that are cut between terms. NULL counts as empty.
    """
    data, ends = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\0", ""))
    first = 0
    while first < len(ends):
        low = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, low + limit, "right")))
        if last > first + 1:
            high = int(ends[last - 1])
            yield first, LOWER[data[low:high]], ends[first:last] - low
        else:
            while low < ends[first]:
                high = _cut(data, low, int(ends[first]), inside, limit)
                yield first, LOWER[data[low:high]], np.array([high - low])
                low = high
        first = last


def terms(text: np.ndarray, ends: np.ndarray, inside: Inside) -> tuple[np.ndarray, pa.BinaryArray]:
    """Every term of a block, in order, and the index of the text that it stands in."""
    marked = inside(text)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False]))))
    start, stop = edge[::2], edge[1::2]
    offsets = np.concatenate(([0], np.cumsum(stop - start))).astype(np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(text[marked])])
    return np.searchsorted(ends, start, "right"), values


def counted_pairs(left: np.ndarray, values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.BinaryArray]:
    """Distinct pairs of ``left`` and a term: left values, codes of the terms, counts, and the terms by code."""
    coded = pc.dictionary_encode(values)
    n = max(len(coded.dictionary), 1)
    pairs, counts = np.unique(left * n + coded.indices.to_numpy(), return_counts=True)
    return pairs // n, pairs % n, counts, coded.dictionary
