"""Removal of repeated passages against a brute-force version, on made-up words."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest

from tieout.llm import repeated_passages
from tieout.llm.repeated_passages import remove_repeats


def brute_force(rows, size):
    seen, result = {}, {}
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: r[0]):
        words = (text or "").encode().split()
        removed = set()
        for at in range(len(words) - size + 1):
            key = tuple(words[at : at + size])
            if seen.setdefault(key, (doc_id, at)) != (doc_id, at):
                removed.update(range(at, at + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in removed).decode()
        result[doc_id] = (len(words), len(removed), kept)
    return result


@pytest.mark.parametrize("cells", [1 << 20, None])
def test_same_as_brute_force(spark, cells):
    rng = random.Random(5)

    def word():
        return rng.choice(["é", "B", "b", "c,", "\x1c", "dd"]) * rng.randint(1, 3)

    passages = [[word() for _ in range(rng.randint(4, 30))] for _ in range(6)]
    rows = [(100, None, 1), (101, "", 1), (102, " \n", 1), (103, "x " * 50, 1), (104, "x " * 7, 1), (105, "x " * 6 + "y", 1)]
    for doc_id in range(60):
        parts = [[word() for _ in range(rng.randint(0, 9))] + rng.choice(passages) for _ in range(rng.randint(0, 5))]
        rows.append((doc_id, rng.choice(" \t\n").join(w for p in parts for w in p), 1))
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int").repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(docs, 6, cells).collect()}
    assert found == brute_force(rows, 6)


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (None, text)], "doc_id int, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs).collect())
    assert found == [(0, 0), (0, 0), (1, 30)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_small_parts_of_the_sketch_are_counted_together():
    parts = [np.array([i, 7], "<u4").tobytes() for i in range(500)]
    with mock.patch.object(repeated_passages.np, "bincount", wraps=np.bincount) as counted:
        counts = repeated_passages._counted_to_two(parts)
    assert counted.call_count == 1
    assert counts[:9].tolist() == [1] * 7 + [2, 1] and counts.sum() == 501
