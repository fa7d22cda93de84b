"""Removing passages that repeat across or within documents.

A window is ``size`` consecutive words. Its smallest phrase of a few words is the
same in every copy, so the number of documents holding that phrase is never below the
number holding the window. A count-min sketch of phrases, built per partition and merged,
never underestimates that. A second pass groups only the windows whose estimate
is two or more, by their exact words' 128-bit hash. A sketch that is too small for the corpus
lets more windows through but loses none.

A window's earliest document is a minimum, which is combined before the shuffle, and
is sent back to that one document. So no group of copies meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.words import WordHashes, byte_texts, mixed, window_hashes

DEPTH = 2
BLOCK_CELLS = 1 << 20
MAX_SKETCH_CELLS = 1 << 31
NO_ID = -(1 << 63)


def _phrases(words: np.ndarray, size: int) -> np.ndarray:
    """The smallest phrase hash in each window of ``size`` words."""
    length = max(1, size // 2 - 2)
    least, span, width = window_hashes(words, length), 1, size - length + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _different(values: np.ndarray) -> np.ndarray:
    """The different values, in order. Neighbouring windows mostly share their phrase, so runs go first."""
    values = np.sort(values[np.diff(values, prepend=~values[:1]) != 0])
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _cells(phrases: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each phrase in each row of the sketch; ``cells`` is a power of two."""
    return [
        (mixed(phrases + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells for row in range(DEPTH)
    ]


def _counted_to_two(parts: Iterable[bytes]) -> np.ndarray:
    """How often each cell of a block occurs in ``parts``, two standing for more.

    Going over a block costs the same for one cell as for a million, so small parts wait for each other.
    """
    counts, waiting, size = np.zeros(BLOCK_CELLS, np.int64), [], 0
    for part in chain(parts, [None]):
        if part is not None:
            waiting.append(part)
            size += len(part)
        if part is None or size >= 4 * BLOCK_CELLS:
            added = np.bincount(np.frombuffer(b"".join(waiting), "<u4"), minlength=BLOCK_CELLS)
            counts, waiting, size = np.minimum(counts + added, 2), [], 0
    return counts


def _sketch(docs: DataFrame, size: int, cells: int) -> dict[int, bytes]:
    """For each block of the merged sketch, a bit for every cell counted twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [_different(_phrases(hashes.of((t or b"").split()), size)) for t in byte_texts(batch)]
            phrases = np.concatenate([*found, np.empty(0, np.uint64)])
            values, counts = np.unique(np.concatenate(_cells(phrases, cells)), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            blocks = values // BLOCK_CELLS
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            parts = np.split((values % BLOCK_CELLS).astype("<u4"), starts[1:]) if len(values) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks[starts], pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["block", "cells"],
            )

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counted_to_two(part for b in batches for part in b.column(b.schema.get_field_index("cells")).to_pylist())
        bits = np.packbits(counts == 2, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int64()), pa.array([bits], pa.binary())], names=["block", "bits"]
        )

    partial = docs.select("text").mapInArrow(count, "block bigint, cells binary")
    merged = partial.groupBy("block").applyInArrow(merge, "block bigint, bits binary")
    return {row["block"]: bytes(row["bits"]) for row in merged.toLocalIterator(prefetchPartitions=True)}


def remove_repeats(docs: DataFrame, size: int = 20, sketch_cells: int | None = None) -> DataFrame:
    """``docs`` (doc_id, text) without words covered by a window that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document. Returns
    doc_id, n_words, n_removed and ``text``, the kept words joined by one space. A null text has
    no words. Null ids come before all others. Rows that share an id don't precede one another, so what
    they share stays. ``sketch_cells`` (a power of two) defaults to a few per phrase, at most
    ``MAX_SKETCH_CELLS``, which bounds what is broadcast.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if sketch_cells is None:
        total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        sketch_cells = min(MAX_SKETCH_CELLS, max(BLOCK_CELLS, 1 << (total // 8).bit_length()))
    blocks = _sketch(docs, size, sketch_cells)
    empty = bytes(BLOCK_CELLS // 8)
    bits = b"".join(blocks.get(block, empty) for block in range(DEPTH * sketch_cells // BLOCK_CELLS))
    sketch = spark.sparkContext.broadcast(bits)

    def estimated_repeated(words: np.ndarray, seen: np.ndarray) -> np.ndarray:
        phrases = _phrases(words, size)
        # Neighbouring windows mostly share their phrase, so each run of one is looked up once.
        starts = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]) != 0)
        repeated = np.ones(len(starts), dtype=bool)
        for cells in _cells(phrases[starts], sketch_cells):
            repeated &= (seen[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return np.repeat(repeated, np.diff(starts, append=len(phrases)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch), strict=True):
                words = hashes.of((text or b"").split())
                chosen = estimated_repeated(words, seen)
                if not chosen.any():
                    continue
                first, at = np.unique(window_hashes(words, size)[chosen], return_index=True)
                second = window_hashes(mixed(words), size)[chosen][at]
                ids = np.full(len(first), NO_ID if doc_id is None else doc_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(ids)],
                    names=["window", "check", "doc_id"],
                )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            rows = []
            firsts = batch.column(2)
            for at, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), byte_texts(batch), strict=True)):
                split = (text or b"").split()
                words = hashes.of(split)
                keys = window_hashes(words, size)
                repeated = np.zeros(len(keys), dtype=bool)
                if len(_different(keys)) < len(keys):
                    repeated[:] = True
                    repeated[np.unique(keys, return_index=True)[1]] = False
                chosen = estimated_repeated(words, seen)
                if chosen.any():
                    own = firsts[at].values
                    own = own.to_numpy(zero_copy_only=False).view(np.uint64) if own is not None else keys[:0]
                    repeated |= chosen & ~np.isin(keys, own)
                change = np.zeros(len(split) + 1, dtype=np.int64)
                starts = np.flatnonzero(repeated)
                change[starts] += 1
                np.subtract.at(change, starts + size, 1)
                removed = np.cumsum(change[:-1]) > 0
                kept = [split[i] for i in np.flatnonzero(~removed)] if len(starts) else split
                rows.append((doc_id, len(split), len(split) - len(kept), b" ".join(kept)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    earliest = (
        docs.mapInArrow(windows, "window bigint, check bigint, doc_id bigint")
        .groupBy("window", "check")
        .agg(F.min("doc_id").alias("first_doc"))
    )
    firsts = earliest.groupBy("first_doc").agg(F.collect_list("window").alias("firsts"))
    own = F.coalesce("doc_id", F.lit(NO_ID)) == F.col("first_doc")
    return (
        docs.join(firsts, own, "left")
        .select("doc_id", "text", "firsts")
        .mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )
