"""Hashes of the words and word sequences of one text, computed on arrays.

Words are runs of characters other than the ASCII space and the controls from
tab to carriage return. ``A`` to ``Z`` count as lower case.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(256, _STEP | np.uint64(1)), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, in order."""
    global _powers
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.zeros(0, np.uint64), start, end
    length = end - start
    while len(_powers) < length.max():
        _powers = np.cumprod(np.full(2 * len(_powers), _STEP | np.uint64(1)), dtype=np.uint64)
    letters = data[~_SPACE[data]]
    first = np.concatenate(([0], np.cumsum(length)[:-1]))
    place = np.arange(len(letters)) - np.repeat(first, length)
    return mix(np.add.reduceat(_BYTE[letters] * _powers[place], first)), start, end


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive words; of all together if there are fewer; nothing for none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + words[k:len(words) - width + 1 + k] + np.uint64(k + 1))
    return out


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct word sequences of a text, sorted."""
    return np.unique(sequence_hashes(word_hashes(text or "")[0], width))
