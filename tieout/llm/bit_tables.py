"""Bit tables of fixed size that tell which rows may belong to a set of ids, however many ids there are.

A table never misses an id of the set. It lets a few others through, which a later join or count must drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 27
BLOCK_BITS = 20


def bit_table(ids: DataFrame) -> Broadcast[np.ndarray]:
    """A table of 2**27 bits (16 MB) with those of all ``id`` values set, built in blocks and sent to every executor."""
    place = F.col("id").bitwiseAND((1 << TABLE_BITS) - 1)
    places = ids.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND((1 << BLOCK_BITS) - 1).alias("bit"))

    def fill(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << BLOCK_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(batch.schema.get_field_index("bit")).to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(bits).tobytes()])], names=["block", "bits"])

    table = np.zeros((1 << (TABLE_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), dtype=np.uint8)
    for row in places.groupBy("block").applyInArrow(fill, "block bigint, bits binary").collect():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return ids.sparkSession.sparkContext.broadcast(table.ravel())


def listed(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = (ids & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
