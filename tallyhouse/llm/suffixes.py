"""Suffix arrays by induced sorting, and their permuted common prefixes.

Positions are handled as numpy vectors: a bucket of the suffix array is
scanned as a whole, not suffix by suffix.
"""

from __future__ import annotations

import numpy as np


def _types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one (S-type)."""
    rise = np.empty(len(s), np.int8)
    rise[:-1] = np.sign(s[1:].astype(np.int64) - s[:-1])
    rise[-1] = -1
    decided = np.where(rise != 0, np.arange(len(s)), len(s) - 1)
    following = np.minimum.accumulate(decided[::-1])[::-1]
    return rise[following] > 0


def _name_pieces(s: np.ndarray, small: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dense ranks of the pieces s[start..end], compared by symbol, then type."""
    pairs = s.astype(np.uint64) * np.uint64(2) + small + np.uint64(1)
    bits = int(pairs.max()).bit_length()
    width = max(1, 63 // bits)

    def packed(at, end):
        key = np.zeros(len(at), np.uint64)
        for k in range(width):
            inside = at + k <= end
            key = (key << np.uint64(bits)) | np.where(inside, pairs[np.minimum(at + k, end)], np.uint64(0))
        return key

    ranks = np.unique(packed(starts, ends), return_inverse=True)[1]
    at = width
    # Those that just ended take part once more: a piece sorts before its continuations.
    longer = np.flatnonzero(ends - starts + 1 >= at)
    while len(longer):
        # Pieces that tie so far and go on are told apart by their next symbols.
        key = packed(starts[longer] + at, ends[longer])
        order = np.lexsort((key, ranks[longer]))
        r, k = ranks[longer][order], key[order]
        step = np.concatenate(([0], (r[1:] == r[:-1]) & (k[1:] != k[:-1])))
        first = np.concatenate(([True], r[1:] != r[:-1]))
        steps = np.cumsum(step)
        within = steps - np.maximum.accumulate(np.where(first, steps, 0))
        if within.any():
            # Make room after each rank for the pieces it is split into.
            extra = np.zeros(int(ranks.max()) + 2, np.int64)
            np.maximum.at(extra, r + 1, within)
            shift = np.cumsum(extra)
            new = ranks + shift[ranks]
            new[longer[order]] += within
            ranks = new
        at += width
        longer = longer[ends[longer] - starts[longer] + 1 >= at]
    return ranks


def _induce(s: np.ndarray, small: np.ndarray, lms_sorted: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted leftmost-smaller ones: two scans over the buckets."""
    n, sigma = len(s), int(s.max()) + 1
    sizes = np.bincount(s, minlength=sigma)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    sa = np.empty(n, np.int64)
    symbols = s[lms_sorted]
    seed_at = np.searchsorted(symbols, np.arange(sigma + 1))

    def deal(batch, want_small, free, direction):
        """Put the predecessors of `batch` at the free end of their buckets."""
        before = batch[batch > 0] - 1
        before = before[small[before] == want_small]
        if not len(before):
            return
        to = s[before]
        order = np.argsort(to, kind="stable")
        to = to[order]
        first = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
        count = np.diff(np.append(first, len(to)))
        rank = np.arange(len(to)) - np.repeat(first, count)
        sa[free[to] + direction * rank] = before[order]
        free[to[first]] += direction * count

    free = heads.copy()
    # The last suffix has the empty one behind it, the smallest of all.
    sa[free[s[-1]]] = n - 1
    free[s[-1]] += 1
    for c in np.flatnonzero(sizes):
        done = heads[c]
        while done < free[c]:
            batch = sa[done:free[c]].copy()
            done = free[c]
            deal(batch, False, free, 1)
        deal(lms_sorted[seed_at[c]:seed_at[c + 1]], False, free, 1)
    large_end = free
    free = ends - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c] - 1
        while done > free[c]:
            batch = sa[free[c] + 1:done + 1][::-1].copy()
            done = free[c]
            deal(batch, True, free, -1)
        deal(sa[heads[c]:large_end[c]][::-1], True, free, -1)
    return sa


def _order_between(s: np.ndarray, small: np.ndarray, lms: np.ndarray, lms_sorted: np.ndarray) -> np.ndarray:
    """What `_induce` returns, for strings with nearly as many symbols as positions.

    A scan would then visit buckets of one suffix each.  The same order comes
    from comparing each suffix up to the next leftmost-smaller position and
    by that position's rank behind it.
    """
    n = len(s)
    rank = np.empty(len(lms) + 1, np.int64)
    rank[np.searchsorted(lms, lms_sorted)] = np.arange(1, len(lms) + 1)
    rank[-1] = 0
    nxt = np.searchsorted(lms, np.arange(n), side="right")
    pieces = _name_pieces(s, small, np.arange(n), np.append(lms, n - 1)[nxt])
    return np.lexsort((rank[nxt], pieces))


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `s` (non-negative integers) in order."""
    if len(s) < 2:
        return np.arange(len(s))
    small = _types(s)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        names = _name_pieces(s, small, lms, np.append(lms[1:], len(s) - 1))
        if names.max() + 1 < len(lms):
            order = suffix_array(names)
        else:
            order = np.argsort(names)
        lms_sorted = lms[order]
    else:
        lms_sorted = lms
    longest = np.diff(np.concatenate(([0], lms, [len(s)]))).max()
    if len(s) > 64 * (int(s.max()) + 1) or longest > 1000:
        return _induce(s, small, lms_sorted)
    return _order_between(s, small, lms, lms_sorted)


def common_prefixes(text: bytes, sa: np.ndarray, limit: int) -> np.ndarray:
    """For each position, the bytes (up to `limit`) shared with the suffix sorted before it.

    Values are in text order.  One position on, at most one byte less is
    shared, so known positions give the ones behind them a start: distances
    are halved, and only what the start leaves open is compared.
    """
    n = len(sa)
    before = np.empty(n, np.int64)
    before[sa[1:]] = sa[:-1]
    before[sa[0]] = -1
    # Two different bytes patterns behind the end keep comparisons inside the text.
    padded = np.frombuffer(text + bytes(limit + 8), np.uint8)
    words = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(padded) - 7,), (1,))
    shared = np.zeros(n, np.int64)

    def extend(at):
        other = before[at]
        have = shared[at]
        live = np.flatnonzero((other >= 0) & (have < limit))
        while len(live):
            i, j, k = at[live], other[live], have[live]
            differ = words[np.minimum(i + k, n)] ^ words[np.minimum(j + k, n)]
            low = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
            have[live] = k + same
            live = live[(same == 8) & (have[live] < limit)]
        room = n - np.maximum(at, other)
        shared[at] = np.minimum(np.minimum(have, limit), room)

    step = 64
    extend(np.arange(0, n, step))
    while step > 1:
        half = step // 2
        at = np.arange(half, n, step)
        shared[at] = np.maximum(shared[at - half] - half, 0)
        extend(at)
        step = half
    return shared
