"""Finding benchmark items inside documents.

Every run of as many words as an item has is a window. A window's SimHash fingerprint is looked up in a
multi-index: fingerprints within ``MAX_BITS`` bits agree in one of eight blocks but for ``BLOCK_BITS`` bits, so
the index misses none of them. The shingles of each candidate are then compared exactly. Windows without a
single benchmark shingle can't be alike and get no fingerprint. A document shorter than an item is one window,
compared with every item that has enough of its shingles.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.words import WordHashes, byte_texts, window_hashes

BLOCKS = 8
MAX_BITS = 20
BLOCK_BITS = MAX_BITS // BLOCKS
ITEM_BLOCK_CHARS = 20_000_000
_FILTER = 1 << 22
PUNCTUATION = string.punctuation.encode()
LEAKS = "doc_id bigint, item_id bigint, start_word bigint, similarity double"


def _plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or b"").decode("utf-8").lower().encode().translate(None, PUNCTUATION).split()


def _window_prints(shingles: np.ndarray, width: int) -> np.ndarray:
    """The SimHash fingerprint of every ``width`` consecutive shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1, bitorder="little")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    return (left & right).total() / max(1, (left | right).total())


class ItemIndex:
    """Benchmark items of one length in words, found by their fingerprint's blocks."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids, self.shingles = [i for i, _ in items], [s for _, s in items]
        self.width = len(self.shingles[0])
        self.prints = np.concatenate([_window_prints(s, self.width) for s in self.shingles])
        values = np.arange(256, dtype=np.uint8)
        self.near = np.bitwise_count(values[:, None, None] ^ self.prints) <= BLOCK_BITS

    def sharing(self, shingles: np.ndarray, least: float) -> np.ndarray:
        """Items with at least a share of ``least`` of their shingles among the given ones."""
        return np.flatnonzero(np.isin(self.shingles, shingles).sum(axis=1) / self.width >= least)

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints are within the radius."""
        found = np.zeros((len(prints), len(self.ids)), dtype=bool)
        for block in range(BLOCKS):
            found |= self.near[prints[:, block], :, block]
        windows, items = np.nonzero(found)
        close = np.bitwise_count(prints[windows] ^ self.prints[items]).sum(axis=1) <= MAX_BITS
        return windows[close], items[close]


class Items:
    """All items of one block of the benchmark."""

    def __init__(self, items: list[tuple[int, bytes]], shingle_words: int, least: float):
        self.least = least
        self.every = WordHashes()
        self.hashes = {w: self.every[w] for _, text in items for w in _plain_words(text)}
        by_size: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for item_id, text in items:
            words = self.every.of(_plain_words(text))
            if len(words):
                size = min(shingle_words, len(words))
                by_size.setdefault((size, len(words)), []).append((item_id, window_hashes(words, size)))
        self.indexes: dict[int, list[ItemIndex]] = {}
        for (size, _), own in by_size.items():
            self.indexes.setdefault(size, []).append(ItemIndex(own))
        self.known = {s: np.unique(np.concatenate([x for i in own for x in i.shingles])) for s, own in self.indexes.items()}
        self.maybe = {s: np.bincount((k % np.uint64(_FILTER)).astype(np.int64), minlength=_FILTER) > 0 for s, k in self.known.items()}

    def leaks(self, text: bytes | None) -> dict[int, tuple[float, int]]:
        """For each item found in the text, the best similarity and the word where that window starts."""
        best: dict[int, tuple[float, int]] = {}
        words = _plain_words(text)
        known = np.fromiter(map(self.hashes.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        hashes = None
        for size, indexes in self.indexes.items():
            shingles = window_hashes(known, size)
            hits = np.flatnonzero(self.maybe[size][(shingles % np.uint64(_FILTER)).astype(np.int64)])
            if len(hits):
                places = np.searchsorted(self.known[size], shingles[hits]) % len(self.known[size])
                hits = hits[self.known[size][places] == shingles[hits]]
            if len(hits):
                # Words that no item has need hashes of their own here: equal ones would pull the fingerprints together.
                hashes = self.every.of(words) if hashes is None else hashes
                shingles = window_hashes(hashes, size)
                for index in indexes:
                    self._search(index, shingles, hits, best)
        return best

    def _search(self, index: ItemIndex, shingles: np.ndarray, hits: np.ndarray, best: dict) -> None:
        """Add the leaks of one index's items among the windows that hold a hit."""
        width = index.width
        for run in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * width) + 1):
            low = max(0, run[0] - width + 1)
            part = shingles[low : run[-1] + width]
            if len(part) >= width:
                found = zip(*index.candidates(_window_prints(part, width)), strict=True)
            elif len(run) / width >= self.least:
                found = ((0, item) for item in index.sharing(part, self.least))
            else:
                continue
            for window, item in found:
                item_id = index.ids[item]
                if best.get(item_id, (0.0, 0))[0] < 1:
                    alike = similarity(part[window : window + width], index.shingles[item])
                    if alike >= self.least and alike > best.get(item_id, (0.0, 0))[0]:
                        best[item_id] = (alike, int(low + window))


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """Each pair of a document (doc_id, text) and a benchmark item (item_id, text) found in it.

    Case and ASCII punctuation don't count; ``start_word`` counts the words before the best
    window. A document shorter than the item is compared as a whole. Null and wordless texts match nothing. Items shorter than a shingle must occur whole. Repeated rows give repeated
    pairs. The benchmark is sent to the executors in blocks of at most about 20 MB, each tried on all documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BLOCK_CHARS

    def leaks_of(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in own])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(shared.value, shingle_words, least)
            for batch in batches:
                rows = [
                    (doc_id, item_id, start, alike)
                    for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch), strict=True)
                    for item_id, (alike, start) in known.leaks(text).items()
                ]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "start_word", "similarity"],
                )

        return docs.mapInArrow(search, LEAKS)

    return reduce(DataFrame.union, map(leaks_of, range(blocks)))
