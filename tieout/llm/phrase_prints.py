"""Document fingerprints from locally consistent parsing.

A text is parsed into phrases of a few symbols, the phrases into longer phrases, and so
on. Deterministic coin tossing places the cuts: a symbol's label is the lowest bit in which it
differs from the symbol before, repeated until labels are few; a phrase starts at each
local maximum. A cut thus depends on a few symbols around it alone, so equal passages get equal phrase
names inside, wherever they start. The fingerprint is a min-wise sketch of the names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.storage import stored
from tieout.llm.words import mixed

SLOTS = 64
TOSSES = 2
FIRST_LEVEL = 2
BATCH_CHARS = 100_000
_STEP = np.uint64(0xD1342543DE82EF95)


def _grouped(values: np.ndarray, owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A name for each group of symbols that begins at ``starts``, from its symbols in order."""
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(mixed(values + place.astype(np.uint64) * _STEP), starts)), owners[starts]


def _phrases(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing for many texts at once; ``owners`` says which text a symbol is of."""
    first = np.diff(owners, prepend=-1) != 0
    changed = first.copy()
    changed[1:] |= values[1:] != values[:-1]
    values, owners = _grouped(values, owners, np.flatnonzero(changed))
    first = np.diff(owners, prepend=-1) != 0
    labels = values
    for _ in range(TOSSES):
        before = np.roll(labels, 1)
        before[first] = ~labels[first]
        lowest = (labels ^ before) & (~(labels ^ before) + np.uint64(1))
        labels = 2 * np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64) + (labels & lowest > 0)
    before, after = np.roll(labels, 1), np.roll(labels, -1)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return _grouped(values, owners, np.flatnonzero(first | ((labels > before) & (labels > after))))


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` 16-bit numbers for each text; 0 marks an empty slot."""
    encoded = [text.encode() for text in texts]
    sizes = np.array([len(e) for e in encoded])
    values = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64)
    owners = np.repeat(np.arange(len(texts)), sizes)
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    level = 0
    while len(values):
        single = np.bincount(owners, minlength=len(texts)) == 1
        if level >= FIRST_LEVEL or single.any():
            counted = slice(None) if level >= FIRST_LEVEL else single[owners]
            names = mixed(values[counted])
            np.minimum.at(least, owners[counted] * SLOTS + (names >> np.uint64(58)).astype(np.int64), names)
        going = ~single[owners]
        values, owners = values[going], owners[going]
        if len(values):
            values, owners = _phrases(values, owners)
        level += 1
    found = np.where(least == np.iinfo(np.uint64).max, 0, least % np.uint64(65535) + np.uint64(1))
    return found.astype(">u2").reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of a text's phrases that the other has too, row by row.

    Of texts of about the same size that share two thirds, that is two thirds. Two texts without phrases have 1.
    """
    used = ((a > 0) | (b > 0)).sum(axis=1)
    common = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, 2 * common / np.maximum(used + common, 1))


PRINTED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(c, pa.float64()) for c in ("near_edited", "near_next")]
)
_EDGES = [("part", pa.int32()), ("side", pa.string()), ("text", pa.string())]


def _compared(ids: list[int | None], texts: list[str], nexts: list[str]) -> list[pa.Array]:
    """The printed columns of documents whose next documents are ``nexts``."""
    edited = []
    for text, other in zip(texts, nexts, strict=True):
        cut = len(text) // 3
        edited.append(text[: len(text) - cut] + other[:cut])
    different = list(dict.fromkeys([*texts, *nexts]))
    places, prints = dict(zip(different, range(len(different)), strict=True)), fingerprints(different)
    own, following = (prints[[places[t] for t in some]] for some in (texts, nexts))
    changed = fingerprints(edited)
    columns = (
        ids,
        [len(t) for t in texts],
        [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        [row.tobytes().hex() for row in own],
        [row.tobytes().hex() for row in changed],
        likeness(own, changed),
        likeness(own, following),
    )
    return [pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited version of it.

    The edit replaces the last third of the characters by the first as many of the next document in
    descending id order; after the last comes the first. A null text is empty. Null ids come last, rows with
    equal ids in order of their text. A document alone in the table is its own next one.
    """
    schema = pa.schema([*_ARROW, *_EDGES])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(doc_id: int | None, text: str, side: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "part": part, "side": side, "text": text}], schema=schema)

        def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
            columns = _compared(ids[:-1], texts[:-1], texts[1:])
            return pa.RecordBatch.from_arrays(
                columns + [pa.nulls(len(ids) - 1, kind) for _, kind in _EDGES], schema=schema
            )

        ids: list[int | None] = []
        texts: list[str] = []
        size, begun = 0, False
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not begun:
                    yield edge(doc_id, text, "head")
                    begun = True
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= BATCH_CHARS and len(ids) > 1:
                    yield rows(ids, texts)
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(ids) > 1:
            yield rows(ids, texts)
        if ids:
            yield edge(ids[-1], texts[-1], "tail")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(_compared(*(c.to_pylist() for c in batch.columns)), schema=_ARROW)

    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = docs.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "text")
    found = stored(ordered.mapInArrow(neighbours, f"{PRINTED}, part int, side string, text string"), "phrase-prints")
    inner = found.where("side IS NULL").drop("part", "side", "text")
    parts = sorted(row["part"] for row in found.where("side = 'head'").select("part").collect())
    order = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next int")
    heads = found.where("side = 'head'").select(F.col("part").alias("next"), F.col("text").alias("other"))
    tails = found.where("side = 'tail'").select("part", "doc_id", "text").join(order, "part").join(heads, "next")
    return inner.union(tails.select("doc_id", "text", "other").mapInArrow(joined, PRINTED))
