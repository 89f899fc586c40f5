"""Word shingles of texts, as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A to Z
lower-cased.  A text with fewer words than a shingle has is one shingle.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CODES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Bytes hashed at a time; only a single word longer than this takes more.
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in a block of bytes that starts and ends between words.

    Prefix sums of ``code[byte] * base**position`` give each word's polynomial
    as a difference, which the inverse power then moves to position 0.
    """
    global _POWERS, _INVERSES
    if len(data) > len(_POWERS):
        _POWERS, _INVERSES = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = _SPACE[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    blocks, at = [], 0
    while at < len(data):
        stop = at + _BLOCK
        while stop < len(data) and not len(gap := np.flatnonzero(_SPACE[data[stop:stop + _BLOCK]])):
            stop += _BLOCK
        stop = stop + int(gap[0]) if stop < len(data) else len(data)
        blocks.append(_hash_words(data[at:stop]))
        at = stop
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint64)


def shingles_in_order(text: str | None, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in text order, with repeats."""
    words = word_hashes(text)
    width = min(size, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mix(total + np.uint64(width))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    found = np.sort(shingles_in_order(text, size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
