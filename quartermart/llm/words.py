"""Hashed words and word shingles of UTF-8 texts, computed in numpy.

A word is a run of bytes other than ASCII white space, compared without regard
to the case of A-Z. Each word becomes one 64-bit integer, so that later steps
compare, sort and join numbers instead of strings.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time: bounds the working memory for texts of any length.
SEGMENT_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, SEGMENT_BYTES + 1)
_INVERSES = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), SEGMENT_BYTES + 1)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _segments(raw: bytes, gaps: np.ndarray):
    """Cut a long text at white space into pieces of about SEGMENT_BYTES."""
    start, end = 0, len(raw)
    while end - start > SEGMENT_BYTES:
        window = np.frombuffer(raw, np.uint8, SEGMENT_BYTES, start)
        spaces = np.flatnonzero(gaps[window])
        if not spaces.size:
            break
        yield raw[start:start + int(spaces[-1])]
        start += int(spaces[-1]) + 1
    yield raw[start:]


def _segment_hashes(raw: bytes, gaps: np.ndarray, stem: int | None) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    space = gaps[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if stem:
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.searchsorted(characters, starts) + stem
        ends = np.minimum(ends, np.append(characters, np.full(stem, data.size))[after])
    powers, inverses = _POWERS, _INVERSES
    if data.size > SEGMENT_BYTES:  # one word longer than a segment
        powers = _powers(_BASE, data.size + 1)
        inverses = _powers(_INVERSES[1], data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_LOWER[data] * powers[:data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str | None, punctuation: bool = True, stem: int | None = None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order; empty for NULL or blank text.

    Without `punctuation`, ASCII signs part words like white space does. With `stem`,
    only so many first characters of each word count.
    """
    raw, gaps = (text or "").encode("utf-8", "replace"), _SPACE if punctuation else _PUNCTUATION
    parts = [_segment_hashes(part, gaps, stem) for part in _segments(raw, gaps) if part]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; empty when there are fewer."""
    count = words.size - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + count]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    A text with fewer than `size` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words = word_hashes(text)
    if 0 < words.size < size:
        return window_hashes(words, words.size) ^ np.uint64(words.size)
    return np.unique(window_hashes(words, size))
