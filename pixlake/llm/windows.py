"""Cutting documents into segments so that equal windows always carry equal keys.

A *window* is a fixed number of consecutive units (bytes or words) of one document. Finding windows that
recur across documents needs all copies of a window in one place, but sending every window is far too much
data. So every window is keyed by the smallest hash among the short grams inside it. Neighbouring windows
mostly share that smallest gram; a run of windows with one key is sent as one segment. Equal windows hold
equal grams, so they get equal keys wherever they stand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd multipliers and shifts of a 64-bit finaliser; any well-mixing constants do.
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Units handled at once, so that the temporary arrays stay in the processor's cache.
BLOCK = 1 << 18


@dataclass(frozen=True)
class Windows:
    """``size`` units in a window; its key is taken from the grams of ``gram`` units inside it."""

    size: int
    gram: int


@dataclass
class Segments:
    """Runs of windows with one key. ``doc`` is the index of the document in the batch, ``start`` the first
    unit in the batch's unit array, ``length`` the number of units that the run's windows cover."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, which: np.ndarray) -> Segments:
        return Segments(self.key[which], self.doc[which], self.start[which], self.length[which])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> _S33)) * _M1
    h ^= h >> _S33
    h *= _M2
    return h ^ (h >> _S33)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, in about log2(width) passes."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    if units.dtype == np.uint8:
        # Eight bytes at a time, read at every offset.
        words = np.ndarray((len(units) - 7,), "<u8", units, strides=(1,))
        parts = [words[at : len(units) - gram + 1 + at] for at in range(0, gram, 8)]
    else:
        parts = [units[at : len(units) - gram + 1 + at] for at in range(gram)]
    h = parts[0] * _M1
    for part in parts[1:]:
        h = (h ^ (h >> _S33)) * _BASE + part
    return mixed(h)


def segments(units: np.ndarray, ends: np.ndarray, windows: Windows) -> Segments:
    """Segments of documents laid end to end in ``units``; ``ends`` holds the end of each document."""
    starts = np.concatenate(([0], ends[:-1]))
    found = []
    first = 0
    while first < len(ends):
        # As many whole documents as fit a block; a longer one alone.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low >= windows.size:
            block = _block_segments(units[low:high], starts[first:last] - low, ends[first:last] - low, windows)
            block.doc += first
            block.start += low
            found.append(block)
        first = last
    if not found:
        none = np.empty(0, np.int64)
        return Segments(none.astype(np.uint64), none, none, none)
    return Segments(*(np.concatenate([getattr(s, f) for s in found]) for f in ("key", "doc", "start", "length")))


def _block_segments(units: np.ndarray, starts: np.ndarray, ends: np.ndarray, windows: Windows) -> Segments:
    smallest = sliding_min(_gram_hashes(units, windows.gram), windows.size - windows.gram + 1)
    # A run begins where the smallest hash changes or a document starts, and ends before a window that
    # would reach into the next document.
    n = len(smallest)
    cut = np.empty(n + 1, bool)
    cut[0] = cut[n] = True
    np.not_equal(smallest[1:], smallest[:-1], out=cut[1:n])
    cut[starts[starts < n]] = True
    last_window = np.maximum(ends - windows.size + 1, starts)
    cut[last_window[last_window < n]] = True
    at = np.flatnonzero(cut)
    start, n_windows = at[:-1], np.diff(at)
    doc = np.searchsorted(ends, start, "right")
    inside = start < last_window[doc]
    start, n_windows, doc = start[inside], n_windows[inside], doc[inside]
    return Segments(smallest[start], doc, start, n_windows + windows.size - 1)


#: Which bytes are white space when words are `[^\x20\x09-\x0D]+`.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def words(text: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every maximal run of bytes that ``separators`` doesn't mark."""
    outside = separators[text]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], outside, [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return start, end, np.empty(0, np.uint64)
    return start, end, run_hashes(text, start, end - start)


_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def run_hashes(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes, eight bytes at a time over all runs together."""
    eights = np.ndarray((len(text) + 1,), "<u8", np.concatenate((text, np.zeros(8, np.uint8))), strides=(1,))
    h = length.astype(np.uint64) * _BASE
    left, at, which = length, start, slice(None)
    while True:
        part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        h[which] = mixed(h[which] + part)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return h
        which = more if isinstance(which, slice) else which[more]
        left, at = left[more] - 8, at[more] + 8
