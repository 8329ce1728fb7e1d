"""Hashes of the words of many texts at once, and of any stretch of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def text_blocks(texts: pa.Array, max_chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in blocks of about ``max_chars`` characters; a longer text is a block of its own."""
    block: list[str | None] = []
    size = 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= max_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text``, separated by ASCII white space; none for NULL."""
    return text.encode().split() if text else []


def hashed_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, one text after another, and where each text ends."""
    ends = np.cumsum([len(own) for own in texts], dtype=np.int64)
    words = chain.from_iterable(texts)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, ends[-1] if len(ends) else 0), ends


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(29))


class Stretches:
    """Hashes of stretches of words, each in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverse = np.full(len(words) + 1, pow(_BASE, -1, 2 ** 64), np.uint64)
        powers[0] = inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from ``start`` to before ``end``, for each pair of them."""
        return scramble((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))
