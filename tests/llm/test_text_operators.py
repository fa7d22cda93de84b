"""Near copies, leaks, toxicity, personal data, fingerprints and language-model scores on made-up texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tieout.llm import markov
from tieout.llm.decontamination import Items, find_leaks
from tieout.llm.markov import Model, score_texts
from tieout.llm.personal_data import amount, different_matches, find_personal_data, redacted, written
from tieout.llm.phrase_prints import compare_with_edits
from tieout.llm.simhash import linked, near_duplicates
from tieout.llm.toxicity import chosen_labels, toxicity

ODD = [(90, None), (91, ""), (92, " \n"), (93, "É"), (None, "no id"), (94, "word " * 20_000), (94, "word " * 20_000)]
EMPTY = "doc_id int, text string"


def words(rng, count, size=3):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(size)) for _ in range(count))


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(1)
    base = [words(rng, 60) for _ in range(8)]
    texts = [b if rng.random() < 0.3 else b + " " + words(rng, rng.randint(1, 2)) for b in base * 7]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(i, t, 7) for i, t in ODD if i is not None]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, component_id int"), 3, 2).collect()

    def own(text):
        parts = (text or "").encode().lower().split()
        shingles = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: own(t) for i, t, _ in rows}
    labels = {i: i for i in prints}
    for _ in prints:
        labels = {a: min(labels[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {i: (prints[i], labels[i]) for i in prints}


def test_index_links_every_close_pair():
    rng = np.random.default_rng(2)
    near = rng.integers(0, 1 << 63, 40, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 63, (40, 30), dtype=np.uint64))
    prints = np.unique(near)
    a, b = linked(prints, 2)
    assert len(set(a.tolist())) == len(a) == len(prints) - 40


def test_leaks(spark):
    rng = random.Random(3)
    items = [(i, words(rng, n)) for i, n in enumerate((3, 12, 40, 60))] + [(9, None), (8, "")]
    edited = items[3][1].rsplit(" ", 1)[0] + " changed"
    rows = [(i, f"{words(rng, 50)} {t.upper()}, {words(rng, 9)}") for i, t in items[:4]] + [(20, words(rng, 400)), (21, edited)] + ODD
    docs, benchmark = spark.createDataFrame(rows, EMPTY), spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start_word"], r["similarity"]) for r in find_leaks(docs, benchmark).collect()}
    assert {k: v for k, v in found.items() if k != (21, 3)} == {(i, i): (50, 1.0) for i in range(4)}
    assert 0.8 <= found[21, 3][1] < 1
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_leak_in_a_document_shorter_than_the_item(spark):
    text = words(random.Random(8), 40)
    docs = spark.createDataFrame([(1, text.rsplit(" ", 1)[0]), (2, text.split(" ", 3)[3]), (3, text.rsplit(" ", 9)[0])], EMPTY)
    found = find_leaks(docs, spark.createDataFrame([(5, text)], "item_id int, text string")).collect()
    assert {r["doc_id"]: (r["start_word"], r["similarity"]) for r in found} == {1: (0, 35 / 36), 2: (0, 33 / 36)}


def test_leaks_of_long_items_with_foreign_words():
    rng = random.Random(9)
    items = [(i, words(rng, 404, 4).encode()) for i in range(20)]
    known = Items(items, 5, 0.8)
    for item_id, text in items:
        own = text.split()
        own[200:226] = [b"foreign%d" % i for i in range(26)]
        assert list(known.leaks(b" ".join(own))) == [item_id]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 80) + (" zuxxo zuxxim" if i % 4 == 0 else "") + f" {words(rng, 9)}", "s") for i in range(400)]
    docs = spark.createDataFrame(rows + [(i, t, "s") for i, t in ODD], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (91, None)], "doc_id int, toxic int")
    found = toxicity(docs, docs, labels).collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found if r["doc_id"] is not None and r["doc_id"] >= 300)
    assert len(found) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    assert {r["predicted"] for r in toxicity(docs, docs, labels.limit(0)).collect()} == {0}


def test_labels_are_cut_in_each_partition(spark):
    labels = spark.range(9_000).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    chosen = chosen_labels(labels, 1_500)
    assert {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()} == {0: 1_500, 1: 1_500}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 2 and "Window" not in plan


def test_personal_data(spark):
    texts = [
        "é a.b@c.de_x@y.zz, 1.2.3.4 and 999.1.1.1; 4111 1111 1111 1111 or 4111111111111112",
        "call +1 (555) 010-0000 now +12 3", "9" * 30_000, "x" * 200_000 + "@", "@" * 50, None, "",
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    found = find_personal_data(docs.union(docs.limit(1)))
    rows = found.select("doc_id", written("base").alias("base"), amount("base", "email").alias("emails"), redacted().alias("text")).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + 1
    assert by_id[0]["base"] == "email:2:10,email:10:17,ip:19:26,card:42:61" and by_id[0]["emails"] == 2
    assert by_id[1]["base"] == "phone:5:22" and by_id[1]["text"].startswith("call [phone] now")
    assert [by_id[i]["base"] for i in range(2, 7)] == [""] * 5 and by_id[5]["text"] is None
    assert re.match(r"é \[email\]\[email\], \[ip\] and", by_id[0]["text"])


def test_ordinary_text_is_left_alone(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(12)
    rows = []
    for i in range(600):
        name, firm = words(rng, 1, 6), words(rng, 1, 7)
        rows += [(f"Please mail {name}@{firm}.example today.",), (f"Please mail {name} [at] {firm} [dot] example today.",), (f"We arrived at {name}.Then it rained.",)]
    plain = ["We arrived at noon.Then it rained.", "Look at example.com for more.", "The years 1990 1991 1992 1993 were good", "The years 1990 1991 1992 were good"]
    docs = spark.createDataFrame([*rows, *[(t,) for t in plain], ("Please mail someone [at] somewhere [dot] example today.",)], "text string")
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    found = {r["text"]: r["new"] for r in find_personal_data(docs).select("text", redacted().alias("new")).collect()}
    assert all(found[t] == t for t in plain)
    assert sum("[email]" in new for t, new in found.items() if "arrived" in t) == 0
    assert found["Please mail someone [at] somewhere [dot] example today."] == "Please mail [email] today."


def test_repeated_match_is_learned_once(spark):
    rows = [(1, "phone", i, 0.0, i) for i in range(50)] + [(2, "phone", 7, 1.0, 0), (2, "card", 8, 0.0, 0)]
    labelled = spark.createDataFrame(rows, "hash long, kind string, features int, label double, context int")
    assert sorted(map(tuple, different_matches(labelled, 3).collect())) == [(0, 0.0), (7, 1.0), (8, 0.0)]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 300)) for i in range(30)] + ODD
    found = compare_with_edits(spark.createDataFrame(rows, EMPTY).repartition(4)).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) and by_id[90]["fingerprint"] == by_id[91]["fingerprint"] and by_id[91]["near_next"] == 1
    assert all(by_id[i]["near_edited"] > 0.4 and by_id[i]["near_next"] < 0.2 for i in range(1, 30))
    text, other = rows[5][1], rows[4][1]
    cut = len(text) // 3
    edited = spark.range(1).select(F.sha2(F.lit(text[:-cut] + other[:cut]), 256)).first()[0]
    assert by_id[5]["edited_sha256"] == edited


def test_likelihood_is_the_sum_over_all_states():
    rng = np.random.default_rng(11)
    model = Model(rng.uniform(0, 9, 3), rng.uniform(0, 9, (3, 3)), rng.uniform(0, 30, (7, 3)))
    texts = [rng.integers(0, 7, size) for size in (1, 5, 8, 3, 7)]

    def by_paths(text):
        paths = itertools.product(range(3), repeat=len(text))
        return sum(model.start[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emits[x, a] for x, a in zip(text, p)) for p in paths)

    whole = model.expected(texts)
    for size in (100, 3, 1):
        assert model.likelihoods(texts, size) == pytest.approx([math.log10(by_paths(t)) for t in texts], abs=1e-5)
        for part, same in zip(model.expected(texts, size), whole):
            assert part == pytest.approx(same, abs=1e-4)


def test_language_model_beats_word_counts(spark):
    rng = random.Random(7)
    kinds = [words(rng, 40).split(), words(rng, 40).split()]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60))) for i in range(200)] + ODD
    docs = spark.createDataFrame(rows, EMPTY)
    found = score_texts(docs, F.col("doc_id") < 150).where("doc_id < 94 OR doc_id BETWEEN 150 AND 199").collect()
    counts = Counter(w for i, t in rows if i is not None and i < 150 for w in [*(t or "").encode().lower().split(), None])
    texts = dict(r for r in rows if r[0] != 94)
    for row in (r for r in found if r["doc_id"] not in (90, 91, 92, 93)):
        tokens = [*texts[row["doc_id"]].encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        assert row["base_score"] == pytest.approx(base) and row["n_tokens"] == len(tokens)
        assert row["score"] > row["base_score"]


def test_language_model_learns_from_long_texts(spark):
    rng = random.Random(10)
    kinds = [words(rng, 40).split() for _ in range(2)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=5_200))) for i in range(12)] + [(i, "same text") for i in range(20, 60)]
    docs = spark.createDataFrame(rows, EMPTY)
    found = score_texts(docs, F.lit(True)).agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.9 * found[1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], EMPTY)
    assert near_duplicates(none, 3, 2).count() == 0
    assert compare_with_edits(none).count() == 0
    assert find_personal_data(none).count() == 0
    assert score_texts(none, F.lit(True)).count() == 0
    assert toxicity(none, none, spark.createDataFrame([], "doc_id int, toxic int")).count() == 0


def test_language_model_needs_few_rounds_over_all_texts(spark, monkeypatch):
    rng, rounds = random.Random(11), []
    kinds = [words(rng, 60).split() for _ in range(4)]
    rows = [(i, " ".join(rng.choices(kinds[i % 4], k=40) + rng.choices(kinds[(i + 1) % 4], k=40))) for i in range(1_600)]
    docs = spark.createDataFrame(rows, EMPTY)
    next_model = markov._next_model

    def counted(model, texts):
        rounds.append(texts.count())
        return next_model(model, texts)

    monkeypatch.setattr(markov, "_next_model", counted)
    monkeypatch.setattr(markov, "SAMPLE_DOCS", 20)
    found = []
    for least in (1 << 60, 1):
        monkeypatch.setattr(markov, "SHARE_TOKENS", least)
        rounds.clear()
        score = score_texts(docs, F.lit(True)).agg(F.sum("score")).first()[0]
        found.append((rounds.count(len(rows)), score / len(rows) / 81))
    assert found[1][0] < found[0][0] and found[1][1] > found[0][1] - 0.01
