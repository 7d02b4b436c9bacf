"""Vectorised word hashes of whole texts, for operators that compare word sequences.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  A text
of any length is read in blocks that end at white space, so memory stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUE = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _blocks(data: np.ndarray, offsets: np.ndarray):
    """Cut ``data`` after white space or the end of a text, every BLOCK bytes or so."""
    start, end, size = 0, len(data), BLOCK
    while start < end:
        stop = min(end, start + size)
        if stop < end:
            text = offsets[np.searchsorted(offsets, stop, "right") - 1]
            spaces = np.flatnonzero(SPACE[data[max(start, stop - 4096):stop]])
            cut = max(text, max(start, stop - 4096) + spaces[-1] + 1 if len(spaces) else 0)
            if cut <= start:
                size *= 2
                continue
            stop = cut
        yield start, stop
        start, size = stop, BLOCK


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a column of strings; null counts as empty.

    Returns the hashes of all words, where each text's words begin among them
    (one more entry ends the last), and where each word begins in its text, in bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = int(offsets[0]) if len(texts) else 0
    size = int(offsets[-1]) - first if len(texts) else 0
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + size] if size else np.zeros(0, np.uint8)
    offsets = offsets - first if len(texts) else np.zeros(1, np.int64)
    hashes, places = [], []
    for start, stop in _blocks(data, offsets):
        part = data[start:stop]
        word = ~SPACE[part]
        edges = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        begins, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * _power(_BASE, len(part))[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * _power(_INVERSE, len(part))[begins]))
        places.append(begins + start)
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    bounds = np.searchsorted(at, offsets)
    return words, bounds, at - np.repeat(offsets[:-1], np.diff(bounds))


def combine(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash the words at ``positions`` of the window that begins at each word."""
    n = max(0, len(words) - max(positions))
    out = np.zeros(n, np.uint64)
    for k in positions:
        out += words[k:k + n] * _power(_BASE, k + 2)[k + 1]
    return mix(out)
