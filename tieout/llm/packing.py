"""Packing token pieces into as few training sequences as possible.

Pieces are packed by best-fit decreasing within partitions. Lower bounds from
dual feasible functions say how many sequences a partition needs at least. A
partition that meets its bound is done but for its emptiest sequence; one that
doesn't gives back every sequence with room. What was given back meets in fewer,
newly mixed partitions and is packed again, until one partition is left or a
round gains nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.llm.storage import stored
from tieout.llm.tokens import encoder, shared_definition
from tieout.llm.words import byte_texts

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
GROUP_PIECES = 50_000
MAX_ROUNDS = 12


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` only where longer.

    A null or empty text is one piece holding ``end_id``. ``ids`` are little-endian
    unsigned 32-bit integers. Repeated rows give repeated pieces.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(definition.value).encode(byte_texts(batch)), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else ([] for _ in schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(cut, PIECES)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of ``lengths`` need.

    The largest total of three families of dual feasible functions: the plain share of the
    capacity, the threshold functions and the rounding functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * counts).sum()) // capacity)
    for low in sizes[sizes <= capacity // 2]:
        value = np.where(sizes > capacity - low, capacity, np.where(sizes < low, 0, sizes))
        best = max(best, -(-int((value * counts).sum()) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's free room.

    A bit per amount of room tells which amounts occur, so the tightest fit is one bit search.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurring, room = 0, []
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        fitting = occurring >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                occurring ^= 1 << left
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        sequence[at], offset[at] = chosen, capacity - left
        room[chosen] = left - size
        by_room[left - size].append(chosen)
        occurring |= 1 << (left - size)
    return sequence, offset, np.array(room, dtype=np.int64)


def _packer(turn: int, last: bool, capacity: int, columns: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group of a turn and says which of its sequences stay."""

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(dtype=np.int64)
        sequence, offset, room = best_fit(lengths, capacity)
        if last:
            keep = np.ones(len(room), dtype=bool)
        elif len(room) == least_sequences(lengths, capacity):
            keep = np.arange(len(room)) != room.argmax()
        else:
            keep = room == 0
        base = (turn << 56) + (int(group["packing_group"].iloc[0]) << 20)
        return group[columns].assign(sequence_id=base + sequence, offset=offset, packing_settled=keep[sequence])

    return packed


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``length`` (1 to ``capacity``) is the only column used; all others are carried along. Columns
    already named ``sequence_id`` or ``offset`` are replaced. An empty table stays empty.
    """
    own = ("sequence_id", "offset", "packing_group", "packing_settled")
    open_pieces = stored(pieces.drop(*own), "pieces")
    columns = open_pieces.columns
    schema = T.StructType(
        [
            *open_pieces.schema.fields,
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("packing_settled", T.BooleanType()),
        ]
    )
    settled, count = [], open_pieces.count()
    for turn in range(MAX_ROUNDS):
        groups = -(-count // group_pieces)
        last = groups <= 1 or turn == MAX_ROUNDS - 1

        group = F.floor(F.rand(seed=turn) * groups).cast("int")
        mixed = open_pieces.withColumn("packing_group", group)
        turned = stored(mixed.groupBy("packing_group").applyInPandas(_packer(turn, last, capacity, columns), schema), "packed")
        settled.append(turned.where("packing_settled"))
        open_pieces = turned.where("NOT packing_settled").select(*columns)
        count = open_pieces.count()
        if not count:
            break
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result.drop("packing_settled")
