"""Words of many texts at once, as 64-bit hashes in flat numpy arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_bytes(belongs: Callable[[int], bool]) -> np.ndarray:
    """For each byte of UTF-8: 0 outside words, else a code that ignores the case of A-Z."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([b + 1 if belongs(b) else 0 for b in lower], np.uint16)


#: Words of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _word_bytes(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Words of everything but ASCII white space.
SPACED = _word_bytes(lambda b: b != 32 and not 9 <= b <= 13)


class Words(NamedTuple):
    """Word hashes of texts that follow each other; text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def room(self, span: int) -> np.ndarray:
        """For each word, whether ``span`` words from it on lie in the same text."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.arange(len(self.hashes)) + span <= ends


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text and of the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash the words of every text; a null text has none."""
    data, offsets = text_bytes(texts)
    codes = word_bytes[data]
    begins = codes > 0
    begins[1:] &= codes[:-1] == 0
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = codes[firsts] > 0
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds)
    size = 1 << max(21, int(len(data)).bit_length())
    sums = np.add.reduceat(codes * _powers(_BASE, size)[:len(data)], starts)
    return Words(mixed(sums * _powers(_BASE_INVERSE, size)[starts]), bounds)


def gram_hashes(words: Words, size: int) -> np.ndarray:
    """A hash of ``size`` consecutive words for each word they can start from.

    Grams near the end of a text run into the next one; see :meth:`Words.room`.
    """
    count = max(0, len(words.hashes) - size + 1)
    grams = words.hashes[:count].copy()
    for shift in range(1, size):
        grams *= np.uint64(_BASE)
        grams += words.hashes[shift:shift + count]
    return mixed(grams + np.uint64(size))


def winnow(grams: np.ndarray, begins: np.ndarray, choices: int) -> np.ndarray:
    """Positions of the smallest gram among each ``choices`` consecutive ones; the last of equal ones.

    ``begins`` marks the positions from which such a run stays in one text.
    """
    least, at = grams[:len(begins)].copy(), np.arange(len(begins))
    for shift in range(1, choices):
        other = grams[shift:shift + len(begins)]
        lower = other <= least
        least[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + shift
    at = at[begins]
    return at[np.diff(at, prepend=-1) > 0]
