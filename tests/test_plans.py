"""Physical plans: one shuffle for the match, pushdown to the scans, no Python in the hot path."""

from __future__ import annotations

from tieout.operators import contracts, matching
from tieout.plans import warehouse
from tieout.sources.tables import feed_in, ledger_in


def physical(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_match_shuffles_once_and_combines_before_the_shuffle(spark, tables):
    folder = tables("sf0.001")
    plan = physical(matching.reconcile(contracts.clean_ledger(ledger_in(spark, folder)), contracts.clean_feed(feed_in(spark, folder))))
    assert plan.count("Exchange hashpartitioning(txn_id") == 1
    assert "partial_sum" in plan and "partial_max" in plan
    assert "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scans(spark, tables):
    folder = tables("sf0.001")
    plan = physical(warehouse.outer_match(spark, folder))
    assert "PushedFilters: [IsNotNull(entry_id), IsNotNull(txn_id)" in plan
    assert "In(side, [credit,debit])" in plan
    assert "In(status, [pending,settled])" in plan
    # The ledger scan reads only what the match needs.
    ledger_scan = [line for line in plan.splitlines() if "ledger_entries" in line][0]
    assert "posted_at" not in ledger_scan and "batch_id" not in ledger_scan and "currency" not in ledger_scan


def test_no_python_evaluation_in_any_query_plan(spark, tables):
    folder = tables("sf0.001")
    for name in ("reconcile_at_tolerance", "break_summary", "headline", "transactions", "foreign_legs", "integrity_gate", "ledger_rejects", "feed_reject_counts", "injected_vs_detected"):
        plan = physical(getattr(warehouse, name)(spark, folder))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
            assert marker not in plan, (name, marker)
