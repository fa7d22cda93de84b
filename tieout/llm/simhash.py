"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks; two that differ in at most ``max_bits`` bits
agree in three blocks at least. So they meet under that agreement, where a hierarchical
index finds them: sorted by Gray rank, neighbours share most bits; an upper node keeps the bits
that all its fingerprints share; two nodes whose shared bits already
differ too often are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.components import components
from tieout.llm.storage import stored
from tieout.llm.words import byte_texts

FAN_OUT = 16
MAX_FRONTIER = 200_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half the shingles' XXH64 (seed 42); A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Each value's place in the Gray code's order."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the same label, the smallest place among them."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of the distinct ``prints`` within ``max_bits`` bits, one per print at most."""
    prints = prints[np.argsort(gray_rank(prints))]
    ones, zeros = [prints], [~prints]
    while len(ones[-1]) > 1:
        starts = np.arange(0, len(ones[-1]), FAN_OUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], starts))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], starts))
    labels = np.arange(len(prints))
    root = np.zeros(1, dtype=np.int64)
    waiting = [(len(ones) - 1, root, root)]
    children = np.arange(FAN_OUT)
    while waiting:
        level, a, b = waiting.pop()
        differing = (ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b])
        near = np.bitwise_count(differing) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            _join(labels, a, b)
            continue
        step = MAX_FRONTIER // FAN_OUT**2
        for at in range(0, len(a), step):
            left = np.repeat((a[at : at + step, None] * FAN_OUT + children), FAN_OUT, axis=1).ravel()
            right = np.tile(b[at : at + step, None] * FAN_OUT + children, FAN_OUT).ravel()
            real = (left <= right) & (right < len(ones[level - 1]))
            waiting.append((level - 1, left[real], right[real]))
    moved = labels != np.arange(len(prints))
    return prints[moved], prints[labels[moved]]


def _agreements(max_bits: int) -> list[int]:
    """Masks of three blocks each; two prints within ``max_bits`` bits agree under one of them."""
    edges = [64 * i // (max_bits + 3) for i in range(max_bits + 4)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs`` (doc_id, text).

    A component holds all documents reachable over fingerprints within ``max_bits`` bits; its id is the smallest
    doc_id in it. Texts without words, null ones too, have fingerprint zero and link like any other.
    Rows with a null id get the smallest known id of their component, or null if there is none, and link
    nothing by themselves.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in byte_texts(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"]
            )

    masks = np.array(_agreements(max_bits), dtype=np.uint64).view(np.int64).tolist()

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not columns:
            return
        under, prints = (np.concatenate(c) for c in zip(*columns, strict=True))
        for mask in np.unique(under):
            a, b = linked(prints[under == mask].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    printed = stored(docs.mapInArrow(fingerprints, "doc_id bigint, print bigint"), "fingerprints")
    different = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "different")
    meeting = different.where("first_doc IS NOT NULL").select(
        F.explode(F.array(*map(F.lit, masks))).alias("mask"), "print"
    )
    by_agreement = meeting.repartition("mask", F.col("print").bitwiseAND(F.col("mask")))
    pairs = by_agreement.mapInArrow(close, "a bigint, b bigint").distinct()
    first = different.select(F.col("print").alias("a"), F.col("first_doc").alias("doc_a"))
    second = different.select(F.col("print").alias("b"), F.col("first_doc").alias("doc_b"))
    links = pairs.join(first, "a").join(second, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    members = components(links)
    owners = different.join(members, F.col("first_doc") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first_doc").alias("component_id")
    )
    return printed.join(owners, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
