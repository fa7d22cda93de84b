"""Phrases and their scores against counts of all phrases of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tieout.llm.collocations import collocations, count_prints, frequent_prints, joined_id, next_to, relation_rows


def counted(rows, least, top):
    """All phrases of up to five words by brute force."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        n = sum(a for p, a in own.items() if len(p) == 1)
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= kept[p[i : i + k]]}
        scored = []
        for phrase in kept.keys() - inside:
            a = kept[phrase]
            score, cut = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        found += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_against_all_counts(spark):
    rng = random.Random(3)
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(["a", "B", "c", "été", "é", "New York"]) + rng.choice(marks) for _ in range(200))) for _ in range(60)]
    rows += [("en", None), ("fr", ""), (None, " .,"), ("en", "word " * 3_000), ("en", "word " * 3_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for least, top in ((5, 2000), (40, 3)):
        assert sorted(map(tuple, collocations(docs, least, top=top).collect())) == counted(rows, least, top)
    assert collocations(docs.limit(0)).count() == 0


def test_long_texts_become_short_rows_that_lose_no_neighbours():
    rng = np.random.default_rng(1)
    first = np.flatnonzero(rng.random(50_000) < 0.8)
    second = np.arange(first[-1] + 1, first[-1] + 500)
    texts = [(places, rng.integers(1, 1 << 60, len(places)).astype(np.uint64)) for places in (first, second)]
    rows = [relation_rows(*text) for text in texts]
    assert max(map(len, rows[0].column(0).to_pylist())) < 4 * 200 and rows[1].num_rows == 1
    want = [(a, b) for places, ids in texts for p, q, a, b in zip(places, places[1:], ids, ids[1:]) if q == p + 1]
    places, heads, rests = next_to(pa.Table.from_batches(rows).combine_chunks().to_batches()[0])
    assert list(zip(heads, rests)) == want
    # Longer phrases begin where two such pairs overlap, never across the two texts.
    assert np.count_nonzero(np.diff(places) == 1) == sum(int(np.sum((p[1:-1] - p[:-2] == 1) & (p[2:] - p[1:-1] == 1))) for p, _ in texts)


def test_rare_phrases_cost_few_bytes_and_frequent_ones_are_found():
    rng = np.random.default_rng(2)
    phrases = np.r_[np.tile(np.arange(1, 4), 50), rng.integers(10, 1 << 60, 300_000)].astype(np.uint64)
    rows = relation_rows(np.arange(len(phrases)), phrases)
    counted = list(count_prints(iter([rows, rows])))
    sent = sum(len(prints) for batch in counted for prints in batch.column(1).to_pylist())
    assert sent < 5 * len(phrases)
    found = np.concatenate([batch.column(0).to_numpy() for batch in frequent_prints(iter(counted), 98)])
    want = joined_id(*np.array([[1, 2], [2, 3], [3, 1]], np.uint64).T) & np.uint64((1 << 32) - 1)
    assert sorted(found.tolist()) == sorted(want.tolist())
