"""Token ids on disk: one zstandard frame per document, all with one trained dictionary.

Short documents hardly compress alone, so a dictionary is trained on the
serialized ids of a sample and shared by every frame. A token folder holds

``dictionary``  one row: the dictionary and its hash
``packs``       rows of up to about 4 MB of frames in ascending document order, each
                with its offset index (ids, frame ends, token counts) and dictionary hash
``shards``      one row per written partition: the tokens that precede it

A document is read by its id from one pack, without touching other frames. Pack
rows are Parquet, so any store that Spark writes to can hold them and failed
tasks leave nothing behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.tokens import encoder, shared_definition
from tieout.llm.words import byte_texts

PACK_BYTES = 4_000_000
SAMPLE_MAX_CHARS = 100_000
PACKS = (
    "shard int, dictionary_hash string, first_doc bigint, last_doc bigint, start bigint, n_tokens bigint, "
    "doc_ids array<bigint>, frame_ends array<bigint>, token_counts array<bigint>, frames binary"
)
TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def train_dictionary(serialized: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for ``serialized``; their plain bytes when too few to train on."""
    try:
        return zstandard.train_dictionary(size, serialized).as_bytes()
    except zstandard.ZstdError:
        return b"".join(serialized)[-size:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    dictionary_bytes: int = 65_536,
    sample_docs: int = 1_000,
) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into a new token ``folder``.

    Every document's ids end with ``end_id``; a null or empty text is that id alone.
    Rows with equal ids are all written, in order of their text; null ids come first. The
    dictionary is trained on ``sample_docs`` documents of up to 100,000 characters
    chosen by a hash of their id. Ids take two bytes where the vocabulary allows it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    definition = shared_definition(spark, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    width = "<u2" if max(encoder(definition.value).vocabulary, end_id) < 1 << 16 else "<u4"

    def serialize(texts: list[bytes | None]) -> Iterator[bytes]:
        for ids in encoder(definition.value).encode(texts):
            yield np.frombuffer(ids + end, dtype="<u4").astype(width).tobytes()

    chosen = [r[0] for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    sample = docs.where(F.col("doc_id").isin(chosen) & (F.length("text") <= SAMPLE_MAX_CHARS)).limit(sample_docs)
    texts = sorted(row["text"].encode() for row in sample.select("text").collect())
    content = train_dictionary(list(serialize(texts)), dictionary_bytes)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content))], "dictionary_hash string, dictionary binary").write.parquet(
        f"{folder}/dictionary"
    )
    shared = spark.sparkContext.broadcast(content)

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(shared.value))
        start, ids, ends, counts, frames = 0, [], [], [], bytearray()

        def row() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            values = {
                "shard": shard,
                "dictionary_hash": name,
                "first_doc": min(known, default=None),
                "last_doc": max(known, default=None),
                "start": start,
                "n_tokens": sum(counts),
                "doc_ids": ids,
                "frame_ends": ends,
                "token_counts": counts,
                "frames": bytes(frames),
            }
            return pa.RecordBatch.from_pylist([values], schema=pack_schema)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), serialize(byte_texts(batch)), strict=True):
                frames += compressor.compress(data)
                ids.append(doc_id)
                ends.append(len(frames))
                counts.append(len(data) // int(width[2]))
                if len(frames) >= PACK_BYTES:
                    yield row()
                    start += sum(counts)
                    ids, ends, counts, frames = [], [], [], bytearray()
        if ids:
            yield row()

    longs = pa.list_(pa.int64())
    pack_schema = pa.schema(
        [("shard", pa.int32()), ("dictionary_hash", pa.string())]
        + [(c, pa.int64()) for c in ("first_doc", "last_doc", "start", "n_tokens")]
        + [("doc_ids", longs), ("frame_ends", longs), ("token_counts", longs), ("frames", pa.binary())]
    )
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(packs, PACKS).write.option("compression", "none").parquet(f"{folder}/packs")
    totals = spark.read.parquet(f"{folder}/packs").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("shard", F.coalesce(before, F.lit(0)).alias("preceding")).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a token ``folder``, or only ``doc_ids``, with their ids.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. A frame whose dictionary is not the folder's is an error.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    name, shared = stored["dictionary_hash"], spark.sparkContext.broadcast(bytes(stored["dictionary"]))
    wanted = None if doc_ids is None else set(doc_ids)
    packs = spark.read.parquet(f"{folder}/packs")
    if wanted is not None:
        within = F.lit(False)
        for doc_id in sorted(wanted):
            within |= (F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)
        packs = packs.where(within)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value))
        for batch in batches:
            for at in range(batch.num_rows):
                pack = batch.slice(at, 1).to_pylist()[0]
                if pack["dictionary_hash"] != name:
                    raise ValueError(f"pack written with dictionary {pack['dictionary_hash']}, folder has {name}")
                rows, begin, start = [], 0, pack["preceding"] + pack["start"]
                for doc_id, end, count in zip(pack["doc_ids"], pack["frame_ends"], pack["token_counts"], strict=True):
                    if wanted is None or doc_id in wanted:
                        data = decompressor.decompress(pack["frames"][begin:end])
                        ids = np.frombuffer(data, dtype=f"<u{len(data) // count}").astype("<u4").tobytes()
                        rows.append({"doc_id": doc_id, "start": start, "n_tokens": count, "ids": ids})
                    begin, start = end, start + count
                yield pa.RecordBatch.from_pylist(rows, schema=document_schema)

    document_schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens")] + [("ids", pa.binary())])
    placed = packs.join(F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard")
    return placed.mapInArrow(documents, TOKENS)
