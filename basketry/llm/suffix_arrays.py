"""Suffix arrays by induced sorting, and truncated common prefixes, in numpy.

Suffixes are classified as smaller (S) or larger (L) than their successor. The
leftmost S suffixes of each run are sorted first: their substrings get names
by one round of induction, and the string of names is sorted by the same
method. All other suffixes then follow in two linear scans. A scan handles one
bucket of equal first symbols at a time, so its work is done by array
operations; strings of names with very many symbols are sorted by doubling
ranks instead, as a scan over as many buckets would not pay.
"""

from __future__ import annotations

import numpy as np

_MOST_BUCKETS = 1024


def _by_doubling(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix order by sorting pairs of ranks, each round covering twice the length, up to ``depth`` symbols."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= min(n, depth):
            return order


def _scatter(values: np.ndarray, symbols: np.ndarray, at: np.ndarray, out: np.ndarray, back: bool) -> None:
    """Append ``values`` to the buckets of their symbols, in order; ``at`` holds each bucket's next free place."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")  # numpy sorts short integers in linear time
    values, symbols = values[order], symbols[order]
    first = np.flatnonzero(np.diff(symbols, prepend=-1))
    counts = np.diff(np.append(first, len(symbols)))
    place = np.arange(len(values)) - np.repeat(first, counts)
    out[at[symbols] - place if back else at[symbols] + place] = values
    at[symbols[first]] += -counts if back else counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Suffix array from the leftmost S suffixes ``seeds`` in their order."""
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.full(len(text), -1, np.int64)
    seed_symbols = text[seeds]
    seed_ends = np.searchsorted(seed_symbols, np.arange(size + 1))
    head = starts.copy()
    last = len(text) - 1
    _scatter(np.array([last]), text[[last]], head, out, False)  # the last suffix is the smallest of its bucket
    for c in range(size):
        if not counts[c]:
            continue
        done = starts[c]
        while done < head[c]:  # runs of one symbol feed their own bucket
            part, done = out[done:head[c]], head[c]
            before = part[part > 0] - 1
            before = before[~smaller[before]]
            _scatter(before, text[before], head, out, False)
        before = seeds[seed_ends[c]:seed_ends[c + 1]] - 1
        before = before[before >= 0]
        before = before[~smaller[before]]
        if len(before):
            _scatter(before, text[before], head, out, False)
    tail = ends - 1
    for c in range(size - 1, -1, -1):
        if not counts[c]:
            continue
        done = tail[c] + 0
        upper = ends[c] - 1
        while upper > tail[c]:  # S suffixes of this bucket so far, from the largest on
            part, upper = out[tail[c] + 1:upper + 1][::-1], tail[c]
            before = part[part > 0] - 1
            before = before[smaller[before]]
            _scatter(before, text[before], tail, out, True)
        larger = out[starts[c]:head[c]][::-1]
        before = larger[larger > 0] - 1
        before = before[smaller[before]]
        if len(before):
            _scatter(before, text[before], tail, out, True)
    return out


def suffix_array(text: np.ndarray, size: int, depth: int | None = None) -> np.ndarray:
    """Start of every suffix of ``text`` (symbols from 0 to ``size`` - 1) in ascending order; a prefix comes first.

    With ``depth``, suffixes that agree in so many symbols may come in any order.
    """
    n = len(text)
    depth = n if depth is None else depth
    if n < 2:
        return np.arange(n)
    if size > _MOST_BUCKETS:
        return _by_doubling(text, depth)
    # S where the next different symbol is larger; the end counts as smaller than any symbol
    change = np.flatnonzero(np.diff(text))
    rising = np.append(text[change + 1] > text[change], False)
    smaller = np.repeat(rising, np.diff(np.concatenate([[-1], change, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost, size)
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost].astype(np.uint16), kind="stable")], size)
    chosen = np.zeros(n, bool)
    chosen[leftmost] = True
    ordered = rough[chosen[rough]]
    names = np.zeros(n, np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(_different(text, leftmost, ordered))])
    reduced = names[leftmost]
    # a name spans two symbols at least, of which the last is the next name's first
    seeds = leftmost[suffix_array(reduced, int(reduced.max()) + 1, depth // 2 + 1)]
    return _induce(text, smaller, seeds, size)


def _different(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For neighbours in ``ordered``, whether their substrings up to the next leftmost S suffix differ."""
    n = len(text)
    length = np.zeros(n, np.int64)
    length[leftmost] = np.diff(np.append(leftmost, n)) + 1
    a, b = ordered[:-1], ordered[1:]
    differ = (length[a] != length[b]) | (a == leftmost[-1]) | (b == leftmost[-1])
    open_, offset = np.flatnonzero(~differ), 0
    while len(open_):
        unequal = text[a[open_] + offset] != text[b[open_] + offset]
        differ[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal & (length[a[open_]] > offset)]
    return differ


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For every place in ``text`` (symbols under 65,536), how long its suffix agrees with the one before it in ``order``.

    Lengths stop at ``limit``. Four symbols are compared at a time, then the rest one by one.
    """
    out = np.zeros(len(text), np.int32)
    ends = np.minimum(len(text) - order, limit)
    padded = np.concatenate([text.astype(np.uint64), np.zeros(4, np.uint64)])
    words = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)
    a, b, most = order[:-1], order[1:], np.minimum(ends[:-1], ends[1:])
    length = np.zeros(len(b), np.int32)
    for symbols, step in ((words, 4), (padded, 1)):
        open_ = np.flatnonzero(length + step <= most)
        while len(open_):
            at = length[open_]
            open_ = open_[symbols[a[open_] + at] == symbols[b[open_] + at]]
            length[open_] += step
            open_ = open_[length[open_] + step <= most[open_]]
    out[b] = length
    return out
