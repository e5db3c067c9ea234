"""Suffix array of one shard of text by induced sorting, with whole-array numpy steps.

Every suffix is L (larger than the next suffix) or S (smaller). The leftmost-S suffixes -- S with an L
before them -- decide the order of all others: scanning the buckets upwards places the L suffixes, scanning
them downwards places the S suffixes. A bucket holds the suffixes that start with one byte. All suffixes that
one bucket places are moved at once, so a scan takes a few steps per byte value, not per suffix.
"""

from __future__ import annotations

import numpy as np

from pixlake.llm.windows import run_hashes


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8), sorted; a suffix sorts before its extensions."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    run_start = np.concatenate(([0], np.flatnonzero(text[1:] != text[:-1]) + 1))
    run_is_s = np.append(text[run_start[1:]] > text[run_start[:-1]], False)
    is_s = np.repeat(run_is_s, np.diff(np.append(run_start, n)))
    leftmost = run_start[1:][run_is_s[1:] & ~run_is_s[:-1]].astype(np.int32)
    if len(leftmost) > 1:
        leftmost = leftmost[_order_of_leftmost(text, is_s, leftmost)]
    return _induced(text, is_s, leftmost)


def _order_of_leftmost(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort the leftmost-S suffixes: name the substrings between them, then pairs of names, pairs of pairs ..."""
    number = np.full(len(text), -1, np.int32)
    number[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    by_substring = number[_induced(text, is_s, leftmost)]
    by_substring = by_substring[by_substring >= 0]
    # A substring reaches up to and including the next leftmost-S position; the last one is like no other.
    length = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1])
    content = run_hashes(text, leftmost, length)[by_substring]
    new = np.append(True, content[1:] != content[:-1])
    new |= (by_substring == len(leftmost) - 1) | np.append(False, by_substring[:-1] == len(leftmost) - 1)
    order, rank = by_substring, np.arange(len(leftmost))
    name = np.empty(len(leftmost), np.int64)
    name[order] = np.maximum.accumulate(np.where(new, rank, 0))
    span, open_ranks = 1, rank
    while True:
        # Only substrings that share their name with others have to be told apart further.
        shared = np.append(name[order[open_ranks[1:]]] == name[order[open_ranks[:-1]]], False)
        shared[1:] |= shared[:-1].copy()
        open_ranks = open_ranks[shared]
        if not len(open_ranks):
            return order
        members = order[open_ranks]
        following = np.where(members + span < len(name), name[np.minimum(members + span, len(name) - 1)] + 1, 0)
        pair = name[members] * (len(name) + 1) + following
        by_pair = np.argsort(pair)
        pair, members = pair[by_pair], members[by_pair]
        order[open_ranks] = members
        name[members] = np.maximum.accumulate(np.where(np.append(True, pair[1:] != pair[:-1]), open_ranks, 0))
        span *= 2


def _induced(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the given order of the leftmost-S suffixes."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    bucket_end = np.cumsum(sizes)
    bucket_start = bucket_end - sizes
    sa = np.empty(n, np.int32)
    used = np.flatnonzero(sizes)

    def place(before: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes one position before the given ones, if of that kind, by first byte and in order."""
        before = before[before > 0] - 1
        before = before[is_s[before] == kind]
        first = text[before]
        order = np.argsort(first, kind="stable")
        return before[order], first[order], np.bincount(first, minlength=256)

    # Upwards: L suffixes from the front of each bucket.
    seeds_first = text[leftmost]
    seeds = leftmost[np.argsort(seeds_first, kind="stable")]
    seeds_end = np.cumsum(np.bincount(seeds_first, minlength=256))
    head = bucket_start.copy()
    sa[head[text[n - 1]]] = n - 1
    head[text[n - 1]] += 1
    for c in used:
        done = bucket_start[c]
        while True:
            new = sa[done : head[c]]
            done = head[c]
            last = not len(new)
            if last:
                new = seeds[(seeds_end[c - 1] if c else 0) : seeds_end[c]]
            found, first, counts = place(new, False)
            if len(found):
                before = np.cumsum(counts) - counts
                sa[np.arange(len(found)) + (head - before)[first]] = found
                head += counts
            if last:
                break
    # Downwards: S suffixes from the back of each bucket.
    tail = bucket_end.copy()
    for c in used[::-1]:
        done = bucket_end[c]
        while True:
            new = sa[tail[c] : done][::-1]
            done = tail[c]
            last = not len(new)
            if last:
                new = sa[bucket_start[c] : head[c]][::-1]
            found, first, counts = place(new, True)
            if len(found):
                before = np.cumsum(counts) - counts
                sa[(tail - 1 + before)[first] - np.arange(len(found))] = found
                tail -= counts
            if last:
                break
    return sa


def permuted_common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each text position: how many bytes its suffix shares with the suffix sorted just before it.

    Going one position on in the text loses one shared byte, unless the two suffixes have different bytes in
    front of them. Only there bytes are compared, eight at a time.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[sa[1:]] = sa[:-1]
    fresh = previous <= 0
    fresh[0] = True
    inner = np.flatnonzero(~fresh)
    fresh[inner] = text[inner - 1] != text[previous[inner] - 1]
    at = np.flatnonzero(fresh)
    common = np.zeros(len(at), np.int64)
    eights = np.ndarray((n + 1,), "<u8", np.concatenate((text, np.zeros(8, np.uint8))), strides=(1,))
    a, b, which = at, previous[at].astype(np.int64), np.flatnonzero(previous[at] >= 0)
    a, b = a[which], b[which]
    while len(which):
        differ = eights[a] ^ eights[b]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3).astype(np.int64)
        same = np.minimum(same, n - np.maximum(a, b))
        common[which] += same
        on = np.flatnonzero(same == 8)
        which, a, b = which[on], a[on] + 8, b[on] + 8
    reach = np.repeat(common + at, np.diff(np.append(at, n)))
    return (reach - np.arange(n)).astype(np.int32)
