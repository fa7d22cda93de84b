"""Words of a text and their hashes, for operators that compare word sequences.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D),
which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MAX_KEPT = 1_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int, factor: int = 0x5851F42D4C957F2D) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes; empty where there are fewer words.

    The polynomial is built by doubling: the sum over 2n words is two sums over n.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total, done = np.zeros(count, dtype=np.uint64), 0
    power, span = hashes, 1
    while True:
        if size & span:
            total = total * np.uint64(pow(factor, span, 1 << 64)) + power[done : done + count]
            done += span
        if done == size:
            return mixed(total)
        power = power[:-span] * np.uint64(pow(factor, span, 1 << 64)) + power[span:]
        span *= 2


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column of an Arrow batch as UTF-8 bytes."""
    return batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()
