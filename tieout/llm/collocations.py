"""Phrases whose words stand together more often than chance, mined from whole corpora.

The occurrences of all frequent phrases of one length form a relation, sorted by text and place and kept in shared
storage. Joining it with itself at the next place gives every phrase that is a word longer. These are counted
over the corpus, and only occurrences of frequent ones enter the next relation. A phrase is named by its first and its
last words, both frequent phrases themselves, so the counts that its score needs are those of earlier lengths.

Most phrases are rare. So only short prints of them are sent and counted first, four bytes for each. A phrase is counted by name if its
print occurs often enough.

Frequent phrases are too many to send to every task. Occurrences are therefore kept by a bit table of fixed size; the
few infrequent ones that it lets through drop out at the next count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tieout.llm.bit_tables import bit_table, listed
from tieout.llm.storage import stored
from tieout.llm.words import mixed

#: Characters that end a piece of text, and the byte that stands for them: UTF-8 never uses it.
ENDS, END = b".,;:!?\n\x0b\x0c\r", b"\xff"
_MARKED = bytes.maketrans(ENDS, END * len(ENDS))
CHUNK_BYTES = 2_000_000
MAX_PAIRS = 1_000_000
#: A print has the low bits of a phrase's id: 12 for its block, which one task counts, and 32 within it.
PRINT_BITS, BLOCKS = 32, 1 << 12
MAX_PRINTS = 2_000_000
#: Different words that a task keeps at once: those it counts, and the hashes of each language.
MAX_WORDS = 400_000
#: Occurrences in a row of a relation, about. Spark sends 10,000 rows at a time to Python, which should stay small.
ROW_OCCURRENCES = 64
SALTS = 64
RELATION = "places binary, phrases binary"
UNKNOWN = "und"


class LanguageWords(dict):
    """Hashes of one language's words; the end of a piece has none."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh64_intdigest(lang)
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
            self[END] = 0
        value = self[word] = self.hashed(word)
        return value

    def hashed(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word, self.seed) or 1


def _sliced(text: bytes) -> Iterator[bytes]:
    """A marked text in slices of about ``CHUNK_BYTES``, cut only where a piece ends."""
    at = 0
    while len(text) - at > CHUNK_BYTES:
        end = text.find(END, at + CHUNK_BYTES)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of neighbouring texts of one language, with ``END`` between pieces. Columns: lang, text."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            for part in _sliced(text.lower().translate(_MARKED)):
                waiting.setdefault(lang, []).append(part)
                sizes[lang] += len(part)
                if sizes[lang] >= CHUNK_BYTES:
                    yield lang, END.join(waiting.pop(lang)).replace(END, b" \xff ").split()
                    del sizes[lang]
        for lang, parts in waiting.items():
            yield lang, END.join(parts).replace(END, b" \xff ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(END, None)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])
        counts.clear()

    for lang, words in chunks(batches):
        counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > MAX_WORDS:
            yield from rows()
    yield from rows()


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted words with their hashes."""
    for batch in batches:
        words = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)
        ids = np.array([LanguageWords(lang).hashed(word) for lang, word in words], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids)], names=["lang", "word", "n", "id"])


def joined_id(head: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The name of the phrase that begins with the phrase ``head`` and ends with ``rest``, one word on."""
    return mixed(head * np.uint64(0x5851F42D4C957F2D) + mixed(rest))


def relation_rows(places: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    """Occurrences in ascending order of place as short rows. A row ends only where the next place has no occurrence."""
    gaps = np.flatnonzero(np.diff(places) != 1) + 1
    wanted = np.searchsorted(gaps, np.arange(ROW_OCCURRENCES, len(places), ROW_OCCURRENCES))
    cuts = np.concatenate([[0], np.unique(gaps[wanted[wanted < len(gaps)]]), [len(places)]])
    columns = []
    for values in (places.astype(np.int32), phrases):
        ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
        columns.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))]))
    return pa.RecordBatch.from_arrays(columns, names=["places", "phrases"])


def next_to(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a relation joined with themselves at the next place: places, first and second phrases.

    Places are numbered anew over all rows, so that those of different texts never follow one another.
    """
    if not batch.num_rows:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    columns = []
    for column, kind in zip(batch.columns, (np.int32, np.uint64), strict=True):
        _, ends, values = column.buffers()
        ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] // np.dtype(kind).itemsize
        columns.append(np.frombuffer(values, kind, ends[-1])[ends[0] :] if ends[-1] else np.zeros(0, kind))
    places, phrases = columns
    follows = np.diff(places) == 1
    last = ends[1:-1] - ends[0] - 1
    follows[last[(last >= 0) & (last < len(follows))]] = False
    both = np.flatnonzero(follows)
    return np.cumsum(2 - follows)[both], phrases[both], phrases[both + 1]


def count_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prints of all phrases one word longer than those of a relation, in blocks, with their counts."""
    waiting: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
        waiting.clear()
        blocks, starts = np.unique(prints >> np.uint64(PRINT_BITS), return_index=True)
        columns = [[part.tobytes() for part in np.split(values.astype(np.uint32), starts[1:])][: len(blocks)] for values in (prints, counts)]
        return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]], names=["block", "prints", "counts"])

    for batch in batches:
        _, heads, rests = next_to(batch)
        if sum(map(len, waiting)) + len(heads) > MAX_PRINTS:
            yield rows()
        waiting.append(joined_id(heads, rests) & np.uint64((BLOCKS << PRINT_BITS) - 1))
    yield rows()


def frequent_prints(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Of the rows of ``count_prints``, sorted by block, the prints that occur ``least`` times in all."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for _, parts in groupby(rows, itemgetter(0)):
        _, prints, counts = zip(*parts, strict=True)
        different, place = np.unique(np.frombuffer(b"".join(prints), np.uint32), return_inverse=True)
        total = np.bincount(place, np.frombuffer(b"".join(counts), np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array(different[total >= least].astype(np.int64))], names=["id"])


def _count_joined(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases one word longer than those of a relation, if ``table`` lists them."""
    kept = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
    waiting: list[list[np.ndarray]] = []

    def summed() -> list[np.ndarray]:
        heads, rests, counts = (np.concatenate(parts) for parts in zip(kept, *waiting, strict=True))
        waiting.clear()
        _, first, place = np.unique(joined_id(heads, rests), return_index=True, return_inverse=True)
        return [heads[first], rests[first], np.bincount(place, counts, len(first)).astype(np.int64)]

    def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(parts[0].view(np.int64)), pa.array(parts[1].view(np.int64)), pa.array(parts[2])], names=["head", "rest", "n"])

    for batch in batches:
        _, heads, rests = next_to(batch)
        found = listed(table, joined_id(heads, rests))
        heads, rests = heads[found], rests[found]
        if sum(len(part[0]) for part in waiting) + len(heads) > MAX_PAIRS:
            kept = summed()
            if len(kept[0]) > MAX_PAIRS:
                yield rows(kept)
                kept = [np.zeros(0, part.dtype) for part in kept]
        waiting.append([heads, rests, np.ones(len(heads), np.int64)])
    yield rows(summed())


def _longer(relation: DataFrame, shorter: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases one word longer than those of ``relation``, and the relation of their occurrences."""
    prints = relation.mapInArrow(count_prints, "block int, prints binary, counts binary").repartition("block").sortWithinPartitions("block")
    table = bit_table(prints.mapInArrow(lambda batches: frequent_prints(batches, least), "id bigint"))
    counts = relation.mapInArrow(lambda batches: _count_joined(batches, table.value), "head bigint, rest bigint, n bigint").groupBy("head", "rest").agg(F.sum("n").alias("n"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, rest = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(joined_id(head, rest).view(np.int64)), *batch.columns], names=["id", "head", "rest", "n"])

    frequent = stored(counts.where(F.col("n") >= least).mapInArrow(name, "id bigint, head bigint, rest bigint, n bigint"), "frequent-phrases")
    heads = shorter.select(F.col("id").alias("head"), "lang", "words", "firsts")
    rests = shorter.select(F.col("id").alias("rest"), F.element_at("words", -1).alias("last"), "lasts")
    phrases = frequent.join(heads, "head").join(rests, "rest").select(
        "id",
        "lang",
        F.concat("words", F.array("last")).alias("words"),
        "n",
        F.concat("firsts", F.array("n")).alias("firsts"),
        F.concat("lasts", F.array("n")).alias("lasts"),
        "head",
        "rest",
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, heads, rests = next_to(batch)
            ids = joined_id(heads, rests)
            found = listed(table.value, ids)
            if found.any():
                yield relation_rows(places[found], ids[found])

    return stored(phrases, "phrases"), stored(relation.mapInArrow(keep, RELATION), "phrase-occurrences")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z. Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs. ``a`` is how often a phrase of 2 to ``longest``
    words occurs, at least ``least``; ``n`` how many words the language has. Of a phrase's cuts in two, the one with
    the lowest score floor(1000 a n / (l r)) counts, where ``l`` and ``r`` are the occurrences of its parts. Phrases that occur only
    inside one longer phrase are left out. Ranks go by score, then ``a``, then the phrase. A null lang is ``und``, a null text
    has no words, repeated rows count each time, and an empty table has no phrases. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string")).where("text <> ''")
    counted = texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word")
    words = stored(counted.agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = stored(words.where(F.col("n") >= least).mapInArrow(_with_ids, "lang string, word string, n bigint, id bigint"), "frequent-words")
    level = frequent.select("id", "lang", F.array("word").alias("words"), "n", F.array("n").alias("firsts"), F.array("n").alias("lasts"))
    table = bit_table(frequent)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, LanguageWords] = {}
        for lang, found in chunks(batches):
            own = hashes.setdefault(lang, LanguageWords(lang))
            ids = np.fromiter(map(own.__getitem__, found), np.uint64, len(found))
            places = np.flatnonzero(listed(table.value, ids) & (ids != 0))
            yield relation_rows(places, ids[places])

    relation = stored(texts.mapInArrow(occurrences, RELATION), "word-occurrences")
    candidates = None
    for _ in range(2, longest + 1):
        level, relation = _longer(relation, level, least)
        around = level.select(F.col("head").alias("id"), "n").union(level.select("rest", "n")).groupBy("id").agg(F.max("n").alias("longer"))
        if candidates is not None:
            kept = candidates[-1].join(around, "id", "left").where("longer IS NULL OR longer < n").drop("longer")
            candidates = [*candidates[:-1], kept, level]
        else:
            candidates = [level]
    every = candidates[0]
    for more in candidates[1:]:
        every = every.union(more)
    return _ranked(every, totals, top)


def _ranked(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # The part before cut k has k words, the part after it the rest.
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), F.get("firsts", k - 1).alias("l"), F.get("lasts", F.size("words") - k - 1).alias("r")),
    )
    parts = phrases.join(totals, "lang").select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n"), F.explode(cuts).alias("cut"))
    parts = parts.select("lang", "phrase", "a", "n", "cut.*")
    score = F.call_function("div", whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)"), whole("l") * whole("r"))
    best = parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("salt"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each share of a language is cut first, so that no task sorts all of a large language's phrases.
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
