"""Token ids, token files and packing, on small rows made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tieout.llm import packing, token_files
from tieout.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", "  \n\t", "Plain words, and more words. And more!", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "don't we're I'll, it's. 'tis 'RE", "a\x1cb\x85c d e", "数据 中文。, １２３ ½ x²,", "École ΣΑΣ, İ ß ẞ ﬁ", "x" * 5000,
    "word " * 6000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text, end):
    return library.encode(text or "", add_special_tokens=False).ids + [end]


def test_words_encode_as_the_whole_text_does(library):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            ours = WordEncoder(file.read())
        for text, ids in zip(ODD_TEXTS, ours.encode([t and t.encode() for t in ODD_TEXTS]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch_dir, library):
    rows = [(10 - i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "y"), (3, "same id", "z")]
    folder = f"{scratch_dir}/tokens"
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string")
    token_files.write_tokens(docs, PATH, folder, end_id=2)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    assert sorted(ids) == sorted(expected(library, text, 2) for _, text, _ in rows)
    assert [r["start"] for r in found] == np.cumsum([0] + [len(x) for x in ids[:-1]]).tolist()
    assert [r["n_tokens"] for r in found] == [len(x) for x in ids]
    one = token_files.read_tokens(spark, folder, [7]).collect()
    assert [r["doc_id"] for r in one] == [7] and one[0] in found


def test_token_files_of_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_tokens(docs, PATH, f"{scratch_dir}/none", end_id=2)
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_hold_every_token_and_fit(spark, library):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id int, text string"), PATH, 0, 64)
    placed = packing.pack(pieces, 64).collect()
    for doc_id, text in rows:
        own = sorted((r for r in placed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = b"".join(bytes(r["ids"]) for r in own)
        assert zlib.crc32(ids) == zlib.crc32(np.array(expected(library, text, 0), "<u4").tobytes())
        assert all(r["length"] == 64 for r in own[:-1])
    check_layout(placed, 64)


def check_layout(placed, capacity):
    by_sequence = {}
    for row in placed:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_partitions_exchange_until_the_bound_is_met(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 70, 3000).tolist() + [100] * 20
    rows = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "id int, length int, offset string")
    placed = packing.pack(rows, 100, group_pieces=200).collect()
    assert sorted(r["id"] for r in placed) == list(range(len(lengths)))
    assert check_layout(placed, 100) <= packing.least_sequences(np.array(lengths), 100) + 1


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "length int"), 10).count() == 0


def test_bounds_never_exceed_the_best_packing():
    assert packing.least_sequences(np.array([6, 6, 6]), 10) == 3
    assert packing.least_sequences(np.array([5, 5, 5, 5]), 10) == 2
    assert packing.least_sequences(np.array([4, 4, 4, 4]), 10) == 2
    assert packing.least_sequences(np.array([], dtype=int), 10) == 0
