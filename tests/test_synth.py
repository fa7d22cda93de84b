"""Posting events and injecting faults: sizes, balance, determinism and detection."""

from __future__ import annotations

import glob

import pytest

from tieout.operators import ledger as books
from tieout.operators import matching, synth
from tieout.plans import jobs
from tieout.sources.tables import break_types_in, orders_in

# Expected sizes of the tables derived from the orders of each scale.
SIZES = {"sf0.001": (3081, 1437, 1539, 1500), "sf0.01": (30793, 14370, 15390, 15000)}


def test_sizes_and_detection_at_two_scales(spark, tables):
    for scale, (legs_n, txns_n, records_n, outcomes_n) in SIZES.items():
        events = orders_in(spark, tables(scale))
        legs = synth.posted_legs(events)
        records = synth.injected_feed(events)
        assert legs.count() == legs_n
        assert legs.select("txn_id").distinct().count() == txns_n
        assert records.count() == records_n
        outcomes = matching.reconcile(legs, records)
        assert outcomes.count() == outcomes_n
        compared = synth.injected_vs_detected(synth.expected_statuses(events), outcomes).collect()
        assert all(r["expected"] == r["detected"] for r in compared)


def test_counts_at_the_smallest_scale(spark, tables):
    events = orders_in(spark, tables("sf0.001"))
    outcomes = matching.reconcile(synth.posted_legs(events), synth.injected_feed(events))
    got = {r["status"]: r["detected"] for r in synth.injected_vs_detected(synth.expected_statuses(events), outcomes).collect()}
    assert got == {"MATCHED": 1206, "AMOUNT_MISMATCH": 93, "STUCK_UNSETTLED": 90, "DUPLICATE": 48, "EXCESS_CREDIT": 63}


def test_posted_ledger_balances_and_is_deterministic(spark, tables):
    events = orders_in(spark, tables("sf0.001"))
    legs = synth.posted_legs(events)
    assert books.global_balance(legs).collect()[0]["balanced"] is True
    assert books.unbalanced_transactions(legs).count() == 0
    again = synth.posted_legs(events.repartition(7))
    assert legs.exceptAll(again).count() == 0 and again.exceptAll(legs).count() == 0


def test_ids_are_padded_never_truncated(spark):
    events = spark.createDataFrame(
        [(7, 100.0, "1997-01-01"), (1234567, 100.0, "1997-01-01"), (-1, 5.0, "1997-01-01"), (8, 0.0, "1997-01-01")],
        "o_orderkey long, o_totalprice double, o_orderdate string",
    ).selectExpr("o_orderkey", "o_totalprice", "to_timestamp_ntz(o_orderdate) AS o_orderdate")
    ids = sorted(r["entry_id"] for r in synth.posted_legs(events).collect())
    assert ids == ["TXN-00007-C", "TXN-00007-D", "TXN-00007-D2", "TXN-1234567-C", "TXN-1234567-D"]


def orders(spark, *keys):
    """One order of 10.00 for each key."""
    rows = spark.createDataFrame([(key,) for key in keys], "o_orderkey long")
    return rows.selectExpr("o_orderkey", "10.0D AS o_totalprice", "TIMESTAMP_NTZ'1997-01-01' AS o_orderdate")


def test_accounts_and_split_debits_of_posted_legs(spark):
    legs = synth.posted_legs(orders(spark, 14, 180, 95)).orderBy("entry_id").collect()
    assert [(r["entry_id"], r["account"], r["side"], str(r["amount"])) for r in legs] == [
        ("TXN-00014-C", "1000:cash", "credit", "10.00"),
        ("TXN-00014-D", "2100:customer_wallet", "debit", "3.33"),
        ("TXN-00014-D2", "2100:customer_wallet", "debit", "6.67"),
        ("TXN-00180-C", "2100:customer_wallet", "credit", "10.00"),
        ("TXN-00180-D", "5000:cost_of_goods_sold", "debit", "10.00"),
    ]


def test_amounts_and_record_ids_of_the_faulty_feed(spark):
    records = synth.injected_feed(orders(spark, 14, 180, 87, 95, 98, 399)).orderBy("record_id").collect()
    assert [(r["record_id"], str(r["amount"]), r["status"], r["label"]) for r in records] == [
        ("EXT-TXN-00014", "10.00", "settled", "MATCHED"),
        ("EXT-TXN-00087", "10.00", "pending", "STUCK_UNSETTLED"),
        ("EXT-TXN-00180", "12.80", "settled", "AMOUNT_MISMATCH"),
        ("EXT-TXN-00399", "10.00", "settled", "DUPLICATE"),
        ("EXT-TXN-00399-2", "10.00", "settled", "DUPLICATE"),
        ("EXT-TXN-00399-3", "15.00", "settled", "DUPLICATE"),
        ("EXT-TXN-ORPHAN-00095", "10.00", "settled", "EXCESS_CREDIT"),
    ]


def test_selftest_ships_files_and_fails_when_a_count_differs(spark, tables, scratch_dir, monkeypatch):
    events, types = orders(spark, 14, 180, 87, 95, 98, 399), break_types_in(spark, tables("sf0.001"))
    found = {r["status"]: (r["expected"], r["detected"]) for r in jobs.orders_fault_selftest(events, types, f"{scratch_dir}/ok").collect()}
    assert found == {
        "MATCHED": (1, 1), "AMOUNT_MISMATCH": (1, 1), "STUCK_UNSETTLED": (2, 2), "DUPLICATE": (1, 1), "EXCESS_CREDIT": (1, 1)
    }
    assert glob.glob(f"{scratch_dir}/ok/delivery/*/part-*") and glob.glob(f"{scratch_dir}/ok/reports/breaks.csv/part-*")
    monkeypatch.setattr(synth, "expected_statuses", lambda events: events.selectExpr("'MATCHED' AS status"))
    with pytest.raises(jobs.SelfTestFailed):
        jobs.orders_fault_selftest(events, types, f"{scratch_dir}/failed")
