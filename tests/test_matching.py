"""Statuses and money at risk for crafted transactions, one rule at a time."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import feed, ledger, pair, record
from tieout.operators import contracts, matching


def outcomes(spark, legs, records, tolerance=Decimal("0.01")):
    df = matching.reconcile(
        contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records)), tolerance
    )
    return {r["txn_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize(
    "booked, bank, expected",
    [
        (18.4, [("18.40", "settled")], ("MATCHED", "0.00")),
        (18.4, [("21.15", "settled")], ("AMOUNT_MISMATCH", "2.75")),
        (18.4, [("18.40", "pending"), ("18.40", "pending")], ("STUCK_UNSETTLED", "18.40")),
        (18.4, [], ("STUCK_UNSETTLED", "18.40")),
        (18.4, [("9.20", "settled")] * 3, ("DUPLICATE", "18.40")),
        (None, [("4.05", "settled")], ("EXCESS_CREDIT", "4.05")),
    ],
)
def test_one_transaction_gets_the_first_rule_that_holds(spark, booked, bank, expected):
    legs = [] if booked is None else pair("INV-7", booked)
    records = [record("INV-7", amount, status=status, record_id=f"BK{i}") for i, (amount, status) in enumerate(bank)]
    (only,) = outcomes(spark, legs, records).values()
    assert (only["status"], str(only["break_amount"])) == expected


def test_an_amount_beyond_the_money_type_never_matches(spark):
    with pytest.raises(Exception, match="too large to reconcile"):
        outcomes(spark, pair("BIG", 5.0), [record("BIG", "9999999999999999.999")])


@pytest.mark.parametrize(
    "settled, status, at_risk",
    [
        (["60.00", "40.00"], "DUPLICATE", "60.00"),
        (["50.00", "50.00", "55.00"], "DUPLICATE", "110.00"),
        (["100.01"], "MATCHED", "0.00"),
        (["100.02"], "AMOUNT_MISMATCH", "0.02"),
        (["99.99"], "MATCHED", "0.00"),
    ],
)
def test_settled_amount_is_a_maximum_and_one_cent_is_forgiven(spark, settled, status, at_risk):
    amount = 50.0 if settled[0] == "50.00" else 100.0
    records = [record("T", s, record_id=f"R{i}") for i, s in enumerate(settled)]
    got = outcomes(spark, pair("T", amount), records)["T"]
    assert got["status"] == status and got["break_amount"] == Decimal(at_risk)


def test_orphans(spark):
    got = outcomes(spark, [], [record("O1", "30.00", record_id="a"), record("O1", "20.00", record_id="b"), record("O2", "30.00", status="pending")])
    assert got["O1"] == {
        "txn_id": "O1",
        "status": "EXCESS_CREDIT",
        "internal_amount": None,
        "settled_amount": Decimal("30.00"),
        "settled_count": 2,
        "break_amount": Decimal("30.00"),
    }
    assert got["O2"]["status"] == "EXCESS_CREDIT"
    assert got["O2"]["break_amount"] == Decimal("0.00") and got["O2"]["settled_amount"] is None


def test_pending_beside_settled_and_other_currency_or_date_still_match(spark):
    records = [
        record("P", "100.00"),
        record("P", "100.00", status="pending", record_id="EXT-P-2"),
        record("E", "100.00", currency="EUR", value_date="2026-02-01"),
    ]
    got = outcomes(spark, pair("P", 100.0) + pair("E", 100.0), records)
    assert got["P"]["status"] == "MATCHED" and got["E"]["status"] == "MATCHED"


def test_split_debits_sum_and_credit_only_ids_are_zero(spark):
    from tests.rows import leg

    legs = [leg("S", "debit", 60.0, entry_id="S-D1"), leg("S", "debit", 40.0, entry_id="S-D2"), leg("S", "credit", 100.0)]
    legs += [leg("C", "credit", 5.0)]
    got = outcomes(spark, legs, [record("S", "100.00")])
    assert got["S"]["status"] == "MATCHED" and got["S"]["internal_amount"] == Decimal("100.00")
    assert got["C"]["internal_amount"] == Decimal("0.00") and got["C"]["status"] == "STUCK_UNSETTLED"


def test_ids_are_exact_text_and_invalid_rows_change_nothing(spark):
    records = [record(" T", "100.00"), record("t", "100.00"), record("T", "abc"), record("T", "100.00", status="Settled")]
    got = outcomes(spark, pair("T", 100.0), records)
    assert got["T"]["status"] == "STUCK_UNSETTLED"
    assert got[" T"]["status"] == "EXCESS_CREDIT" and got["t"]["status"] == "EXCESS_CREDIT"


def test_tolerance_only_moves_mismatches_to_matched(spark):
    legs = pair("A", 100.0) + pair("B", 100.0) + pair("C", 100.0)
    records = [record("A", "100.50"), record("B", "105.00"), record("C", "100.00"), record("C", "100.00", record_id="x")]
    tight = outcomes(spark, legs, records)
    loose = outcomes(spark, legs, records, Decimal("1.00"))
    assert tight["A"]["status"] == "AMOUNT_MISMATCH" and loose["A"]["status"] == "MATCHED"
    assert tight["B"]["status"] == loose["B"]["status"] == "AMOUNT_MISMATCH"
    assert tight["C"]["status"] == loose["C"]["status"] == "DUPLICATE"


@pytest.mark.parametrize("bad", ["-0.01", "0.001", "abc", None])
def test_tolerance_must_be_non_negative_cents(bad):
    with pytest.raises((ValueError, TypeError, ArithmeticError)):
        matching.check_tolerance(bad)


def test_outer_match_equals_a_join_of_the_two_rollups(spark, tables):
    from pyspark.sql import functions as F

    from tieout.operators.ledger import ledger_rollup
    from tieout.sources.tables import feed_in, ledger_in

    folder = tables("odd")
    legs = contracts.clean_ledger(ledger_in(spark, folder))
    records = contracts.clean_feed(feed_in(spark, folder))
    joined = ledger_rollup(legs).join(matching.feed_rollup(records), "txn_id", "full").select(
        "txn_id", "internal_amount", F.coalesce("settled_count", F.lit(0)).cast("bigint").alias("settled_count"), "settled_amount"
    )
    union_form = matching.outer_match(legs, records)
    assert joined.exceptAll(union_form).count() == 0 and union_form.exceptAll(joined).count() == 0
