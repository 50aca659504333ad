"""Hash the words and word shingles of whole texts with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SEGMENT = 1 << 20

# Tab, line feed, vertical tab, form feed, carriage return and space end a word.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but digits and (lower-cased) letters does.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_UP = _powers(_BASE, 1 << 12)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 12)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(raw: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the start and the end of every word of some bytes."""
    global _UP, _DOWN
    if len(raw) >= len(_UP):
        _UP, _DOWN = (_powers(int(p[1]), 2 * len(raw)) for p in (_UP, _DOWN))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps[raw], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _UP[:len(raw)])])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts]), starts, ends


def word_hashes(text: str | None, gaps: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash per word, in order, with A-Z lower-cased; ``gaps`` says
    which bytes end a word."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    parts, start = [], 0
    while len(raw) - start > _SEGMENT:
        ends = np.flatnonzero(gaps[raw[start + _SEGMENT:start + 2 * _SEGMENT]])
        if not len(ends):  # one word of a megabyte or more: take the rest together
            break
        end = start + _SEGMENT + int(ends[0])
        parts.append(hash_words(raw[start:end], gaps)[0])
        start = end
    return np.concatenate([*parts, hash_words(raw[start:], gaps)[0]])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, in order; shorter texts are one
    run, and a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(_BASE) + words[i:len(words) - size + 1 + i])
    return h


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), size))
