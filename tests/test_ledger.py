"""Double-entry checks, the integrity gate and the strict run."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import feed, leg, ledger, pair, record
from tieout.operators import contracts
from tieout.operators import ledger as books
from tieout.plans import jobs


def clean(spark, rows):
    return contracts.clean_ledger(ledger(spark, rows))


def test_balanced_transaction_has_its_value(spark):
    got = books.transactions(clean(spark, pair("TXN-1", 100.0))).collect()[0]
    assert got["leg_count"] == 2 and got["value"] == Decimal("100.00")
    assert [x["entry_id"] for x in got["legs"]] == ["TXN-1-C", "TXN-1-D"]
    assert books.unbalanced_transactions(clean(spark, pair("TXN-1", 100.0))).count() == 0


def test_unbalanced_and_short_transactions(spark):
    rows = pair("BAD", 100.0, credit=90.0) + pair("ONECENT", 50.0, credit=49.99) + [leg("LONE", "debit", 10.0)]
    legs = clean(spark, rows)
    assert {r["txn_id"]: (r["debits"], r["credits"]) for r in books.unbalanced_transactions(legs).collect()} == {
        "BAD": (Decimal("100.00"), Decimal("90.00"))
    }
    assert [tuple(r) for r in books.short_transactions(legs).collect()] == [("LONE", 1)]
    violations = {r["txn_id"]: r["violation"] for r in books.transaction_violations(legs).collect()}
    assert violations == {"BAD": "unbalanced", "LONE": "too_few_legs"}


def test_lone_leg_repeated_is_not_short(spark):
    row = leg("TWICE", "debit", 10.0)
    assert books.short_transactions(clean(spark, [row, row])).count() == 0


def test_tolerated_cents_add_up_in_the_global_balance(spark):
    rows = pair("A", 10.01, credit=10.00) + pair("B", 10.01, credit=10.00)
    legs = clean(spark, rows)
    assert books.unbalanced_transactions(legs).count() == 0
    got = books.global_balance(legs).collect()[0]
    assert got["net"] == Decimal("0.02") and got["balanced"] is False
    one = books.global_balance(clean(spark, pair("A", 10.01, credit=10.00))).collect()[0]
    assert one["balanced"] is True


def test_account_balances_keep_exact_text_and_zero_nets(spark):
    rows = pair("A", 10.0) + [leg("B", "debit", 5.0, account="1000:cash "), leg("B", "credit", 5.0, account="1000:cash ")]
    nets = {r["account"]: r["net"] for r in books.account_balances(clean(spark, rows)).collect()}
    assert nets == {"1000:cash": Decimal("10.00"), "4000:revenue": Decimal("-10.00"), "1000:cash ": Decimal("0.00")}


def test_foreign_legs_use_the_entry_id_parent(spark):
    rows = [
        leg("A", "debit", 10.0, entry_id="A-D"),
        leg("B", "credit", 10.0, entry_id="A-C"),
        leg("C", "credit", 1.0, entry_id="A-X"),
        leg("C", "credit", 1.0, entry_id="A-Y"),
        leg("NODASH", "debit", 1.0, entry_id="NODASH"),
        leg("X-Y", "debit", 1.0, entry_id="X-Y-Z-1"),
    ]
    got = {r["txn_id"]: r["foreign_ids"] for r in books.foreign_legs(clean(spark, rows)).collect()}
    assert got == {"A": ["B", "C"], "X-Y-Z": ["X-Y"]}


def test_strict_run_reconciles_clean_books(spark, scratch_dir):
    out = jobs.reconcile_strict(ledger(spark, pair("OK", 10.0)), feed(spark, [record("OK", "10.00")]), scratch_dir)
    assert [(r["txn_id"], r["status"]) for r in out.collect()] == [("OK", "MATCHED")]
