"""Hashes of word windows, and the content-defined blocks that windows fall into.

All functions work on whole arrays, so a text costs a few passes over its words.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Words in the n-gram whose smallest hash in a window places a block.
ANCHOR_WORDS = 8
_PLACE_BITS = np.uint64((1 << 24) - 1)
# Odd 64-bit multipliers, one pair for each of two independent mixings.
_MIXERS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def mix(left: np.ndarray, right: np.ndarray, family: int = 0) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    first, second = (np.uint64(m) for m in _MIXERS[family])
    mixed = (left ^ (left >> np.uint64(29))) * first + right
    return (mixed ^ (mixed >> np.uint64(32))) * second


def hash_windows(hashes: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """The hash of every ``width`` consecutive words, by joining hashes of halves."""
    size, spans = 1, hashes
    result, done = None, 0
    while True:
        if width & size:
            result, done = (spans, size) if result is None else (
                mix(*_aligned(result, spans, done), family), done + size)
        if done == width:
            return result
        spans = mix(*_aligned(spans, spans, size))
        size *= 2


def _aligned(left: np.ndarray, right: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    right = right[shift:]
    size = min(len(left), len(right))
    return left[:size], right[:size]


def split_words(text: str) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def blocks(hashes: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor, the smallest n-gram hash inside.

    A passage repeated elsewhere has the same blocks there, but for its two
    ends.  ``start`` is a block's first window, ``windows`` their number,
    ``anchor`` the n-gram's hash, ``head`` and ``tail`` hashes that together
    stand for all of the block's words.
    """
    grams = hash_windows(hashes, ANCHOR_WORDS)
    places = np.arange(len(grams), dtype=np.uint64) & _PLACE_BITS
    least, size, span = (grams & ~_PLACE_BITS) | places, 1, width - ANCHOR_WORDS + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[start[1:], len(least)] - 1
    place = start + ((least[start] - start.astype(np.uint64)) & _PLACE_BITS).astype(int)
    return {"start": start, "windows": last - start + 1, "anchor": grams[place],
            "head": mix(hash_windows(hashes, width)[start], (last - start).astype(np.uint64)),
            "tail": hash_windows(hashes, width, 1)[last]}
