"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over the last seven bytes of a text, and where its lowest bits are
all ones a chunk ends, unless the same bytes ended an earlier one: text that
repeats is no reason for more chunks. So chunks depend on nearby bytes, and after
an edit nearly all others stay the same. Each chunk leaves two characters, and
the signature of a text is their sequence. The number of bits asked for, the
level, grows with the text, so that a signature has at most 64 cuts. A
fingerprint holds the signatures of its own level and of the next, in which
chunks are twice as long; so texts whose levels differ by one can still be
compared, by edit distance.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW, LEAST_LEVEL, MOST_CUTS = 7, 3, 64
_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_SEGMENT = 1 << 20


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of WINDOW bytes."""
    n = len(data) - WINDOW + 1
    h = np.zeros(n, np.uint32)
    for j in range(WINDOW):
        h = h * np.uint32(0x01000193) + data[j:j + n]
    h = (h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return h ^ h >> np.uint32(13)


def _cuts(data: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The level, the ends of the chunks at that level, and whether each is an end at the next level too."""
    level, ends, hashes = LEAST_LEVEL, np.zeros(0, np.int64), np.zeros(0, np.uint32)
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint8), data])
    ones = lambda: np.uint32((1 << min(level, 32)) - 1)
    for start in range(0, len(data), _SEGMENT):
        h = _rolling(padded[start:start + _SEGMENT + WINDOW - 1])
        found = np.flatnonzero(h & ones() == ones())
        ends, hashes = np.concatenate([ends, found + start + 1]), np.concatenate([hashes, h[found]])
        first = np.sort(np.unique(hashes, return_index=True)[1])
        ends, hashes = ends[first], hashes[first]
        while len(ends) > MOST_CUTS:
            level += 1
            stay = (hashes & ones() == ones()) & (level <= 32)
            ends, hashes = ends[stay], hashes[stay]
    bit = np.uint32(1 << min(level, 31))
    return level, ends, hashes & bit != 0


def _signature(data: bytes, ends: np.ndarray) -> str:
    view, out, start = memoryview(data), [], 0
    for end in [*ends.tolist(), len(data)]:
        if end > start:
            code = zlib.crc32(view[start:end])
            out.append(_DIGITS[code & 63] + _DIGITS[code >> 6 & 63])
        start = end
    return "".join(out)


def fingerprint(text: str | None) -> str:
    """``level:signature:signature of the next level``; equal texts have equal ones, and NULL counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    level, ends, coarse = _cuts(np.frombuffer(data, np.uint8))
    return f"{level}:{_signature(data, ends)}:{_signature(data, ends[coarse])}"


def _alike(a: str, b: str) -> float:
    """1 less the edit distance of two signatures, as a share of their lengths; a replaced chunk costs two edits."""
    a, b = ([s[k:k + 2] for k in range(0, len(s), 2)] for s in (a, b))
    if not a or not b:
        return float(a == b)
    places: dict[str, int] = {}
    for k, chunk in enumerate(a):
        places[chunk] = places.get(chunk, 0) | 1 << k
    # a zero bit marks where the longest common subsequence with the chunks of b so far grows
    full = row = (1 << len(a)) - 1
    for chunk in b:
        match = row & places.get(chunk, 0)
        row = (row + match | row - match) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(one: str | None, other: str | None) -> float:
    """From 0 for texts without common chunks, or of very different length, to 1 for equal ones."""
    if one is None or other is None:
        return 0.0
    if one == other:
        return 1.0
    (k, fine, coarse), (m, other_fine, other_coarse) = one.split(":"), other.split(":")
    gap = int(k) - int(m)
    if gap == 0:
        return max(_alike(fine, other_fine), _alike(coarse, other_coarse))
    if abs(gap) > 1:
        return 0.0
    return _alike(fine, other_coarse) if gap == 1 else _alike(coarse, other_fine)


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t) for t in texts], dtype=object), "string")(text)


def likeness_of(one: Column | str, other: Column | str) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; 0 where either is NULL."""
    return F.pandas_udf(lambda a, b: pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float), "double")(one, other)
