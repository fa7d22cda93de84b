"""Groups of documents that share most of their word sequences, found by an exact similarity join.

All shingles have one global order, the rarest first. Two similar sets must share a shingle among the first of each,
so only documents that do are candidates. The order is cut into fragments: each fragment counts on its own how many shingles
a pair shares there, and a pair's sum decides. No task ever holds two whole long texts. Only sets that are in a candidate pair are cut and moved.

Only groups are wanted, not all pairs. Where many documents share a first shingle, each is first compared with one of them, a few
times over. Pairs that are in one group by then need no comparing. All others are compared by short prints, in blocks of bounded size. Prints
never tell similar sets apart, and whatever pairs they let through are counted exactly, so no link between groups is lost.

Counts for the order come from a sketch of fixed size over all documents. It decides how many candidates there are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tieout.llm.bit_tables import bit_table, listed
from tieout.llm.components import components
from tieout.llm.storage import stored
from tieout.llm.words import WordHashes, byte_texts, mixed, window_hashes

CELL_BITS = 24
BLOCK_BITS = 20
FRAGMENTS = 8
#: A cell's level is this many times the logarithm (base 2) of its count.
LEVELS = 4
#: Shingles whose cell counts two to this power count as frequent.
FREQUENT_BITS = 20
TURNS = 2
BLOCK_SETS = 1_000


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The different shingles of a text as hashes; a shorter text is one shingle, one without words has none."""
    words = (text or b"").lower().split()
    return np.unique(window_hashes(hashes.of(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def shared_sketch(texts: DataFrame, size: int) -> Broadcast[np.ndarray]:
    """For each of 2**24 cells, how often its shingles occur, as a logarithm in one byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, hashes = np.zeros(1 << CELL_BITS, np.uint8), WordHashes()
        for batch in batches:
            for text in byte_texts(batch):
                own = (shingles(text, size, hashes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
                cells[own] += cells[own] < 255
        packed = [zstandard.compress(part.tobytes(), 1) for part in cells.reshape(-1, 1 << BLOCK_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed)], names=["block", "cells"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BLOCK_BITS, np.int64)
        for batch in batches:
            for part in batch.column(batch.schema.get_field_index("cells")):
                total += np.frombuffer(zstandard.decompress(part.as_py()), np.uint8)
        levels = np.minimum(LEVELS * np.log2(total + 1), 127).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])], names=["block", "cells"])

    kind = "block int, cells binary"
    sketch = np.zeros((1 << (CELL_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in texts.select("text").mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).collect():
        sketch[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(sketch.ravel())


def ordered(own: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Shingles as places in the global order, ascending: 7 bits for how frequent one is, 56 of its hash."""
    level = sketch[(own >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
    return np.sort(level << np.uint64(56) | own >> np.uint64(8)).view(np.int64)


def set_name(places: np.ndarray) -> int:
    """A number for a set of shingles; equal sets have equal ones."""
    return xxhash.xxh64_intdigest(places.tobytes()) - (1 << 63)


def print_of(places: np.ndarray) -> bytes:
    """Bits of a set, at least two a shingle: one is set if an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their prints in bits.
    """
    bits = max(64, 1 << (2 * len(places)).bit_length())
    fallen = np.bincount((mixed(places.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(fallen.astype(np.uint8) & 1, bitorder="little").tobytes()


def folded(prints: np.ndarray, words: int) -> np.ndarray:
    """Prints, one a row, as if they had been made with fewer bits: ``words`` times 64."""
    return np.bitwise_xor.reduce(prints.reshape(len(prints), -1, words), axis=1)


def first_places(count: int, percent: int) -> int:
    """Among how many of its first shingles a set must share one with any similar set."""
    return count + percent * count // -100 + 1 if count else 0


def _near(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar by their prints; few enough, mostly, that the sets themselves needn't move to them."""
    both = pairs.join(prints.select(F.col("node").alias("a"), "print"), "a").join(prints.select(F.col("node").alias("b"), F.col("print").alias("other")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for sides in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True):
                words = min(map(len, sides)) // 8
                one, other = (folded(np.frombuffer(side, np.uint64)[None], words) for side in sides)
                bits.append(int(np.bitwise_count(one ^ other).sum(dtype=np.int64)))
            size = batch.column(1).to_numpy() + batch.column(3).to_numpy()
            possible = (100 + percent) * np.array(bits, np.int64) <= (100 - percent) * size
            yield batch.select(range(4)).filter(pa.array(possible))

    return both.select("a", "a_size", "b", "b_size", "print", "other").mapInArrow(compare, "a bigint, a_size bigint, b bigint, b_size bigint")


def _paired(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sets that occur in ``pairs``, each with a document that has it."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    return stored(wanted.select("node", "wanted_id").join(nodes, "node", "left_semi"), "paired-sets")


def _fragments(docs: DataFrame, sets: DataFrame, sketch: Broadcast[np.ndarray], size: int) -> DataFrame:
    """The shingles of ``sets`` (node, wanted_id) in fragments of the global order. No other document's text is moved."""
    table = bit_table(sets.select(F.xxhash64("wanted_id").alias("id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            own = batch.filter(pa.array(listed(table.value, batch.column(0).to_numpy().view(np.uint64))))
            ids, nodes, fragments, parts = [], [], [], []
            for doc_id, text in zip(own.column(1).to_pylist(), byte_texts(own), strict=True):
                places = ordered(shingles(text, size, hashes), sketch.value)
                # The hash below the frequency deals all levels of the order evenly among the fragments.
                fragment_of = places >> 53 & (FRAGMENTS - 1)
                for fragment in np.unique(fragment_of).tolist():
                    ids.append(doc_id)
                    nodes.append(set_name(places))
                    fragments.append(fragment)
                    parts.append(places[fragment_of == fragment])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                names=["doc_id", "node", "fragment", "places"],
            )

    found = docs.select(F.xxhash64("doc_id").alias("hash"), "doc_id", "text").mapInArrow(cut, "doc_id bigint, node bigint, fragment int, places array<bigint>")
    of_set = (found["node"] == sets["node"]) & found["doc_id"].eqNullSafe(sets["wanted_id"])
    return found.join(sets, of_set, "left_semi").drop("doc_id")


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, a_size, b, b_size) that are similar: shared shingles are counted by fragment and summed."""
    other = fragments.select(F.col("node").alias("b"), "fragment", F.col("places").alias("other"))
    own = fragments.select(F.col("node").alias("a"), "fragment", "places")
    shared = pairs.join(other, "b").join(own, ["a", "fragment"]).withColumn("shared", F.size(F.array_intersect("places", "other")))
    total = shared.groupBy("a", "b", "a_size", "b_size").agg(F.sum("shared").alias("shared"))
    enough = (100 + percent) * F.col("shared") >= percent * (F.col("a_size") + F.col("b_size"))
    return total.where(enough).select("a", "b")


def _possible(percent: int, one: str = "", other: str = "other_") -> Column:
    """Whether two sets can be similar, judged by one shingle that both have.

    Before it they share at most the shingles that any other set has too, after it all that is left of the smaller rest.
    """
    before = F.least(f"{one}before", f"{other}before")
    rest = F.least(*[F.col(f"{side}size") - F.col(f"{side}place") for side in (one, other)])
    return (100 + percent) * (before + rest) >= percent * (F.col(f"{one}size") + F.col(f"{other}size"))


def _renamed(entries: DataFrame) -> DataFrame:
    return entries.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "before", "group")])


def _with_groups(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Entries of shingles that still stand in several groups, with each set's group and the shingle's largest one."""
    if groups is None:
        grouped = entries.withColumn("group", F.col("node"))
    else:
        grouped = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    sizes = grouped.groupBy("shingle", "group").agg(F.count("*").alias("sets"))
    several = sizes.groupBy("shingle").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("sets", "group")).alias("main"))
    return grouped.join(several.where("groups > 1").select("shingle", "main"), "shingle")


def _by_one(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of each set with one set of another group that shares a first shingle: the one it shares most with.

    Sets of a shingle are dealt by size, as only those of like size can be similar. Each turn cuts the sizes at other points.
    """

    def like_size(size: str) -> Column:
        return F.floor(F.log(F.col(size)) / -math.log(min(percent, 99) / 100) + turn / TURNS).alias("sizes")

    others = _renamed(entries)
    columns = [c for c in others.columns if c != "shingle"]
    hubs = others.groupBy("shingle", like_size("other_size")).agg(F.min_by(F.struct(*columns), F.xxhash64("other_node", F.lit(turn))).alias("hub"))
    paired = entries.withColumn("sizes", like_size("size")).join(hubs, ["shingle", "sizes"]).select("*", "hub.*").where((F.col("other_group") != F.col("group")) & _possible(percent))
    counted = paired.groupBy("node", "size", "other_node", "other_size").agg(F.count("*").alias("n"))
    best = counted.groupBy("node", "size").agg(F.max(F.struct("n", "other_node", "other_size")).alias("best"))
    return best.select(F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("best.other_node").alias("b"), F.col("best.other_size").alias("b_size"))


def _blocks(entries: DataFrame) -> DataFrame:
    """Which sets meet in which block: those outside a shingle's main group as ``is_row``, with all that have such a shingle.

    A large group is dealt over a grid, so that no block has many more than ``BLOCK_SETS`` sets on a side.
    """
    outside, place = F.col("group") != F.col("main"), F.xxhash64("node")
    members = entries.select("main", "node", "group", "size").distinct()
    grid = members.groupBy("main").agg(
        F.ceil(F.count_if(outside) / BLOCK_SETS).alias("rows"), F.ceil(F.count("*") / BLOCK_SETS).alias("columns")
    )
    dealt = members.join(grid, "main")
    own = ["node", "group", "size"]
    rows = dealt.where(outside).select(
        "main", F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), F.lit(True).alias("is_row"), *own
    )
    columns = dealt.select(
        "main", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column"), F.lit(False).alias("is_row"), *own
    )
    return rows.union(columns)


class Block:
    """Prints of the sets that may be similar to a row of a block, by length; longer ones are folded to compare them with shorter."""

    def __init__(self, columns: list[tuple]):
        by_length: dict[int, list[tuple]] = {}
        for column in columns:
            by_length.setdefault(len(column[-1]), []).append(column)
        self.parts = {}
        for length, own in by_length.items():
            own.sort(key=itemgetter(2))
            nodes, groups, sizes = (np.array([column[i] for column in own], np.int64) for i in range(3))
            self.parts[length] = nodes, groups, sizes, {length: np.frombuffer(b"".join(c[-1] for c in own), np.uint64).reshape(len(own), -1)}

    def alike(self, group: int, size: int, own_print: bytes, percent: int) -> np.ndarray:
        """Differing bits, node, group and size of all sets of other groups that can be similar to one set."""
        found = [np.zeros((4, 0), np.int64)]
        for length, (nodes, groups, sizes, prints) in self.parts.items():
            low, high = np.searchsorted(sizes, -(-percent * size // 100)), np.searchsorted(sizes, 100 * size // max(percent, 1), "right")
            if low == high:
                continue
            common = min(length, len(own_print))
            if common not in prints:
                prints[common] = folded(prints[length], common // 8)
            own = folded(np.frombuffer(own_print, np.uint64)[None], common // 8)
            bits = np.bitwise_count(prints[common][low:high] ^ own).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(((100 + percent) * bits <= (100 - percent) * (size + sizes[low:high])) & (groups[low:high] != group)) + low
            found.append(np.stack([bits[near - low], nodes[near], groups[near], sizes[near]]))
        return np.concatenate(found, axis=1)


def _nearest(found: np.ndarray, group: int, joined: dict[int, int]) -> np.ndarray:
    """Of the sets found for one, the nearest of each group that ``joined`` doesn't yet connect with its own."""

    def root(of: int) -> int:
        while of in joined:
            of = joined[of]
        return of

    found = found[:, np.argsort(found[0], kind="stable")]
    kept = []
    for at in np.sort(np.unique(found[2], return_index=True)[1]).tolist():
        own, other = root(group), root(int(found[2, at]))
        if own != other:
            joined[max(own, other)] = min(own, other)
            kept.append(at)
    return found[:, kept]


def _left_over(entries: DataFrame, prints: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets of different groups that can be similar by their prints, whichever shingle they share.

    With ``nearest`` only as many of a block as it takes to connect its groups.
    """
    keys = ["main", "row", "column"]
    parts = _blocks(entries).join(prints, "node").select(*keys, "is_row", "node", "group", "size", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            sides = {is_row: [m[4:] for m in own] for is_row, own in groupby(members, itemgetter(3))}
            block, joined = Block(sides.get(False, [])), {}
            for node, group, size, own_print in sides.get(True, []):
                found = block.alike(group, size, own_print, percent)
                if nearest:
                    found = _nearest(found, group, joined)
                if found.shape[1]:
                    own = [pa.array(np.full(found.shape[1], value, np.int64)) for value in (node, size)]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(found[1]), pa.array(found[3])], names=["a", "a_size", "b", "b_size"])

    pairs = parts.repartition(*keys).sortWithinPartitions(*keys, "is_row").mapInArrow(compare, "a bigint, a_size bigint, b bigint, b_size bigint")
    return pairs.distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A document's set has its different shingles of ``size`` words; A-Z count as a-z, words end at ASCII white space. Documents are linked
    if they share at least ``percent`` of all shingles that either has. ``component_id`` is the smallest doc_id that links lead
    to. A shorter text is one shingle. Null and wordless texts have none and are linked with nothing. Repeated rows are linked
    with each other. Shingles are told apart by 56 bits, sets by 64.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketch = shared_sketch(docs, size)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [ordered(shingles(text, size, hashes), sketch.value) for text in byte_texts(batch)]
            columns = [
                pa.array(map(set_name, sets), pa.int64()),
                pa.array(map(len, sets), pa.int64()),
                pa.array([s[: first_places(len(s), percent)] for s in sets], pa.list_(pa.int64())),
                pa.array(map(print_of, sets), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "node", "size", "first", "print"])

    sets = stored(docs.mapInArrow(begin, "doc_id bigint, node bigint, size bigint, first array<bigint>, print binary"), "first-shingles")
    names = sets.select("doc_id", "node", "size").join(_groups(docs, sets, sketch, size, percent), "node", "left")
    names = names.select("doc_id", "size", F.coalesce("component", "node").alias("group"))
    smallest = names.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return names.join(smallest, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _groups(docs: DataFrame, sets: DataFrame, sketch: Broadcast[np.ndarray], size: int, percent: int) -> DataFrame:
    """node and component of all sets that similar pairs connect, but for the first of each group."""
    every = sets.select("node", "size", F.posexplode("first").alias("place", "shingle"))
    # Frequent shingles stay unseen, dealt by set: looking for a second set must not bring all of theirs together.
    is_frequent = F.shiftright("shingle", 56) >= LEVELS * FREQUENT_BITS
    same_shingle = Window.partitionBy("shingle", F.when(is_frequent, F.col("node")).otherwise(0))
    in_several = is_frequent | (F.min("node").over(same_shingle) < F.max("node").over(same_shingle))
    before = F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1
    entries = stored(every.withColumn("several", in_several).where("several").drop("several").distinct().withColumn("before", before), "shared-shingles")

    wanted = entries.select("node").distinct().join(sets.select("node", "doc_id", "print"), "node").groupBy("node").agg(F.min("doc_id").alias("wanted_id"), F.max("print").alias("print"))
    wanted = stored(wanted, "wanted-sets")
    are_repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    prints = wanted.select("node", "print")
    groups = None
    for turn in range(TURNS + 2):
        left = stored(_with_groups(entries, groups), "groups-left")
        if groups is not None and left.isEmpty():
            break
        if turn < TURNS:
            pairs = _near(_by_one(left, turn, percent), prints, percent)
        else:
            # The nearest sets connect most groups. Only what is apart after that needs all its pairs compared.
            pairs = _left_over(left, prints, percent, nearest=turn == TURNS)
        pairs = stored(pairs, "pairs")
        fragments = _fragments(docs, _paired(pairs, wanted), sketch, size)
        # Only a repeated doc_id can bring a set in twice; without any, the sets needn't move.
        fragments = stored(fragments.dropDuplicates(["node", "fragment"]) if are_repeated else fragments, "fragments")
        links = stored(_linked(pairs, fragments, percent), "links")
        if groups is None:
            groups = components(links)
        elif not links.isEmpty():
            groups = components(links.union(groups))
    return groups
