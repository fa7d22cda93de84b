"""Tables that jobs write beside their result, and jobs over empty tables."""

from __future__ import annotations

from decimal import Decimal as D

from tests.rows import feed, leg, ledger, pair, record
from tieout.plans import jobs
from tieout.sources.tables import break_types_in


def test_reconciliation_writes_quarantine_and_gate(spark, scratch_dir):
    legs = pair("FINE", 10.0) + pair("OFF", 100.0, credit=90.0) + [leg("ALONE", "debit", 5.0), leg("ODD", "sideways", -1.0)]
    records = [record("FINE", "10.00"), record("OFF", "abc"), record(None, "1.00", status="failed")]
    jobs.reconcile_books(ledger(spark, legs), feed(spark, records), scratch_dir)
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine/ledger").collect()
    assert [(r["txn_id"], r["reasons"]) for r in rejected] == [("ODD", ["bad_side", "bad_amount"])]
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine/feed").collect()
    assert sorted((str(r["txn_id"]), r["reasons"]) for r in rejected) == [("None", ["missing_txn_id", "bad_status"]), ("OFF", ["bad_amount"])]
    gate = {r["check_name"]: (r["violations"], r["passed"]) for r in spark.read.parquet(f"{scratch_dir}/integrity_gate").collect()}
    assert gate == {"ledger_contract": (1, False), "feed_contract": (2, False), "leg_count": (1, False), "txn_balance": (1, False), "global_balance": (1, False)}


def test_jobs_over_empty_tables(spark, tables, scratch_dir):
    legs, records = ledger(spark, []), feed(spark, [])
    dated = jobs.date_partitioned_outcomes(legs, records, f"{scratch_dir}/dated")
    assert dated.count() == 0 and dated.columns[0] == "outcome_date"
    assert jobs.at_risk_alerts(dated, f"{scratch_dir}/alerts").count() == 0
    assert jobs.reconcile_books(legs, records, f"{scratch_dir}/books").count() == 0
    summary = jobs.reconcile_report_bundle(legs, records, break_types_in(spark, tables("odd")), f"{scratch_dir}/bundle")
    assert {r["amount"] for r in summary.collect()} == {D("0.00")}
