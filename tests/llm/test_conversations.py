"""Repaired conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from tieout.llm.conversations import cheapest_edits, find_faults, repair, repair_report

TURNS = "conv_id int, turn int, role string, text string, cost string"


def all_edits(rows):
    """Cost and initials of the cheapest edits, ties by ASCII order, by trying every edit in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        fits = [r for r in "sua" if re.fullmatch("s?(ua)*u?", roles + r)]
        heap += [(cost + 3, audit + "I", at, roles + r) for r in fits if r != "s"]
        if at < len(rows):
            role, fault = rows[at]
            heap.append((cost + 4, audit + "D", at + 1, roles))
            more = 3 * (fault == "truncated")
            if fault in (None, "truncated"):
                heap += [(cost + more + (0 if r == role[:1] else 3), audit + ("K" if r == role[:1] else "R"), at + 1, roles + r) for r in fits if r != "s" or role[:1] == "s"]
        heapq.heapify(heap)


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(400):
        rows = [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 9))]
        steps = list(cheapest_edits(rows))
        assert "".join(s.initials for s in steps) == all_edits(rows)[1], rows


def test_edits_are_given_out_early():
    read = 0

    def rows():
        nonlocal read
        for at in range(100_000):
            read += 1
            yield ("user", "assistant")[at % 2], None

    steps = cheapest_edits(rows())
    ahead = max(read - at for at, _ in enumerate(steps))
    assert read == 100_000 and ahead < 20


def test_long_undecided_conversation():
    assert sum(s.edit == "R" for s in cheapest_edits([("user", None)] * 50_000)) == 25_000


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes"), (1, None, "system", "Be kind."), (2, 5, None, None), (3, 1, "user", "A. \n"), (3, 1, "user", "A. \n")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    found = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(turns).collect()}
    assert found == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 1, 0, 1, 7, "KDI")}
    edits = repair(find_faults(turns)).where("conv_id = 3").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in edits] == [("K", "user", "A. \n"), ("D", None, None), ("I", "assistant", "")]
    assert repair_report(turns.limit(0)).count() == 0
