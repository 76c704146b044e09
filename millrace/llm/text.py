"""Words, word hashes and shingles of document texts, as numpy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Lower-casing touches A to Z only, so results
do not depend on a locale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
#: A word, for Spark's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


class WordHashes(dict):
    """64-bit hash of each word seen; forgets all when it reaches ``limit`` words."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self._limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) - (1 << 63)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words, in text order.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    words = hashes.view(np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * _FACTOR + words[k: k + len(out)])
    return out


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Consecutive rows with equal ``key`` from a partition sorted by it, one table each."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(starts, starts[1:]):
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)
