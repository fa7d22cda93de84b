"""Causes of failing transactions by example, and circular bookings against a plain search of small graphs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from tests.rows import ledger, leg, pair
from tieout.operators import audit, contracts


def test_causes_of_failing_transactions(spark):
    balanced = pair("R", 10.0)
    rows = [
        *balanced, balanced[1],
        leg("J", "debit", 5.0), leg("J", "CR", 5.0, entry_id="J-C1"),
        leg("M", "debit", 7.0), leg("N", "credit", 7.0, entry_id="M-C1"), *pair("N", 3.0),
        leg("U", "debit", 8.0), leg("U", "credit", 9.5, entry_id="U-C1"),
        leg("V", "debit", 4.0), leg(None, "credit", 4.0, entry_id="V-C1"),
        leg("W", "debit", 6.0), leg("W", "debit", 6.0),
        *pair("fine", 1.0),
    ]
    found = {r["txn_id"]: (r["violation"], r["cause"], r["difference"]) for r in audit.imbalance_causes(ledger(spark, rows)).collect()}
    assert found == {
        "R": ("unbalanced", "REPEATED", D("-10.00")),
        "J": ("too_few_legs", "REJECTED", D("5.00")),
        "M": ("too_few_legs", "MISPOSTED", D("7.00")),
        "N": ("unbalanced", "MISPOSTED", D("-7.00")),
        "U": ("unbalanced", "UNEXPLAINED", D("-1.50")),
        "V": ("too_few_legs", "REJECTED", D("4.00")),
        "W": ("unbalanced", "UNEXPLAINED", D("12.00")),
    }
    assert audit.imbalance_causes(ledger(spark, [])).count() == 0


def reachable(links, start):
    seen, waiting = set(), [start]
    while waiting:
        for after in links[waiting.pop()] - seen:
            seen.add(after)
            waiting.append(after)
    return seen


def test_circles_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows, moves = [], defaultdict(list)
    for i in range(120):
        month, amount, names = rng.choice([1, 2]), rng.choice([10.0, 20.0, 30.0]), "abcdefghijkl"
        debits, credits = rng.choices(names, k=rng.choice([1, 1, 2])), rng.choices(names, k=rng.choice([1, 1, 2]))
        day = dt.date(2026, month, rng.randint(1, 28))
        rows += [leg(f"T{i}", "debit", amount / len(debits), account=a, entry_date=day) for a in debits]
        rows += [leg(f"T{i}", "credit", amount / len(credits), account=a, entry_date=day) for a in credits]
        moves[dt.date(2026, month, 1), D(amount).quantize(D("0.01"))].append((set(credits), set(debits)))
    want = set()
    for (month, amount), own in moves.items():
        links = defaultdict(set)
        for credits, debits in own:
            for a in credits:
                links[a] |= debits - {a}
        for a in list(links):
            group = {b for b in reachable(links, a) if a in reachable(links, b)}
            if len(group) > 1:
                count = sum(any(x != y for x in c & group for y in d & group) for c, d in own)
                want.add((month, amount, min(group), tuple(sorted(group)), count))
    # Each graph in one task, and all over the cluster.
    for most_links in (audit.MOST_LINKS, 0):
        found = audit.circular_bookings(contracts.clean_ledger(ledger(spark, rows)), most_links).collect()
        assert len(found) == len(want) > 3 and {(*r[:3], tuple(r[3]), r[4]) for r in found} == want


def test_a_sum_that_comes_back(spark):
    def move(name, source, target):
        return [leg(name, "debit", 50.0, account=target), leg(name, "credit", 50.0, account=source)]

    rows = [*move("1", "A", "B"), *move("2", "B", "C"), *move("3", "C", "A"), *move("4", "A", "A"), *move("5", "A", "D")]
    (found,) = audit.circular_bookings(contracts.clean_ledger(ledger(spark, rows))).collect()
    assert tuple(found) == (dt.date(2026, 1, 1), D("50.00"), "A", ["A", "B", "C"], 3)
    assert audit.circular_bookings(contracts.clean_ledger(ledger(spark, rows[:4]))).count() == 0


def test_one_graph_searched_at_once():
    ends = [(txn, account, credited) for txn, source, target in ("1AB", "2BC", "3CA", "4AD", "5EF", "6FE", "7AA") for account, credited in ((source, True), (target, False))]
    assert sorted(audit.circles(ends)) == [(["A", "B", "C"], 3), (["E", "F"], 2)]
    # A long chain back to its start, and the same chain left open.
    chain = [(str(i), str((i + side) % 5_000), side == 0) for i in range(5_000) for side in (0, 1)]
    assert [(len(accounts), moves) for accounts, moves in audit.circles(chain)] == [(5_000, 5_000)] and audit.circles(chain[2:]) == []
