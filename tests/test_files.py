"""Report files and CSV deliveries: exact lines, part order, quarantine and round trips."""

from __future__ import annotations

import glob
import os

import pytest

from tests.rows import feed, ledger, pair, record
from tieout.operators import contracts, matching
from tieout.plans import jobs
from tieout.sources import reports
from tieout.sources.tables import break_types_in, feed_in, ledger_in


def file_lines(folder: str, pattern: str = "part-*") -> list[str]:
    lines: list[str] = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8", newline="") as handle:
            text = handle.read()
        lines.extend(text.split("\n")[:-1] if text else [])
    return lines


def test_breaks_file_lines_in_reporting_order(spark, scratch_dir):
    legs = pair("B", 100.0) + pair("A", 100.0) + pair("x,y", 10.0)
    records = [record("A", "90.00"), record("B", "100.00", status="pending"), record(" Z", "3029.40")]
    out = matching.reconcile(contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records)))
    lines = reports.write_breaks_csv(matching.break_outcomes(out), f"{scratch_dir}/breaks.csv")
    want = [
        "txn_id,status,internal_amount,settled_amount,settled_count,break_amount",
        "A,AMOUNT_MISMATCH,100.00,90.00,1,10.00",
        "\" Z\",EXCESS_CREDIT,,3029.40,1,3029.40",
        "B,STUCK_UNSETTLED,100.00,,0,100.00",
        "\"x,y\",STUCK_UNSETTLED,10.00,,0,10.00",
    ]
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == want
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    assert file_lines(f"{scratch_dir}/breaks.csv") == want


def test_report_bundle_writes_three_reports_for_the_run_date(spark, tables, scratch_dir):
    folder = tables("sf0.001")
    summary = jobs.reconcile_report_bundle(
        ledger_in(spark, folder), feed_in(spark, folder), break_types_in(spark, folder), scratch_dir, "2026-06-26"
    )
    assert summary.count() == 5
    for name in ("breaks.csv", "summary.csv", "audit_report.md"):
        assert glob.glob(f"{scratch_dir}/reports/{name}/part-*"), name
    report = file_lines(f"{scratch_dir}/reports/audit_report.md")
    assert report[0].endswith("2026-06-26")
    assert any("USD 46,111.43 at risk" in line for line in report)
    assert sum("**AMOUNT_MISMATCH**" in line for line in report) == 1


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_dated_outcomes_are_partitioned_and_alerts_hold_only_dates_over_the_threshold(spark, tables, scratch_dir):
    folder = tables("odd")
    dated = jobs.date_partitioned_outcomes(ledger_in(spark, folder), feed_in(spark, folder), f"{scratch_dir}/dated")
    assert glob.glob(f"{scratch_dir}/dated/outcomes/outcome_date=*/part-*")
    daily = jobs.at_risk_alerts(dated, f"{scratch_dir}/alerts", "500.00")
    alerts = spark.read.parquet(f"{scratch_dir}/alerts/alerts")
    assert alerts.count() == daily.filter("alert").count() > 0
    assert alerts.filter("at_risk_amount <= 500.00").count() == 0
