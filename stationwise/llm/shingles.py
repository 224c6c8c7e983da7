"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np

STRETCH_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_draw = np.random.default_rng(20_011)
_LETTER = _draw.integers(0, 1 << 64, 256, np.uint64)
_PLACE = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers that spreads every bit (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stretches(text: bytes):
    """The text in stretches of about a megabyte that never cut a word."""
    at = 0
    while len(text) - at > STRETCH_BYTES:
        gap = re.compile(rb"[ \t-\r]").search(text, at + STRETCH_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of an UTF-8 text, with A to Z in lower case."""
    found = []
    for part in _stretches(text.lower()):
        letters = np.frombuffer(part, np.uint8)
        inside = np.flatnonzero(~_SPACE[letters])
        if not len(inside):
            continue
        starts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
        lengths = np.diff(starts, append=len(inside))
        place = np.arange(len(inside)) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        found.append(scramble(np.add.reduceat(_LETTER[letters[inside]] * powers[place], starts)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """A hash for each run of ``width`` words in order; for fewer words, one for all of them."""
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    total = np.full(count, np.uint64(width))
    for i in range(width):
        total += words[i:i + count] * _PLACE[i]
    return scramble(total)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending; empty for a text without words."""
    return np.unique(shingle_hashes(word_hashes(text), width))
