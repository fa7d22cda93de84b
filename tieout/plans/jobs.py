"""End-to-end jobs over raw ledger and feed DataFrames.

Each job takes its inputs as DataFrames and an output folder, writes its
tables there (replacing earlier output) and returns what it wrote, read back
from storage.

The flagship job scans each raw input twice: once for the quarantine, once
for the clean rows. It shuffles once, to build the per-id state from which
the gate findings and the outcomes are both derived.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators import contracts, gate, matching, reporting, synth
from tieout.schemas import CLEAN_FEED, FEED_QUARANTINE, TOLERANCE
from tieout.sources import csv, reports
from tieout.sources.tables import read_existing, write_table


def ingest_ledger(ledger: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land raw legs: ``clean`` gets the valid legs typed, ``quarantine`` the rest with reasons."""
    quarantine = write_table(contracts.ledger_rejects(ledger), f"{out_dir}/quarantine")
    clean = write_table(contracts.clean_ledger(ledger), f"{out_dir}/clean")
    return clean, quarantine


def landed_feed(spark, out_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The clean and quarantine feed tables of all committed landing runs."""
    log = read_existing(spark, f"{out_dir}/landed_files")
    if log is None:
        return None
    runs = log.select("run_id").distinct()
    tables = []
    for name, schema in (("clean", CLEAN_FEED), ("quarantine", FEED_QUARANTINE)):
        table = read_existing(spark, f"{out_dir}/{name}")
        if table is None:
            table = spark.createDataFrame([], schema).withColumn("run_id", F.lit("").cast("string"))
        tables.append(table.join(runs, "run_id", "left_semi").drop("run_id"))
    return tables[0], tables[1]


def ingest_feed(feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land raw records once per delivery file: ``clean`` and ``quarantine`` with reasons.

    Delivery files already listed in ``landed_files`` are skipped, so a
    rerun over landed files adds nothing. Each run appends under its own
    ``run_id`` partition. Its file names are appended to ``landed_files``
    last, which commits the run. Readers see only committed runs, so a run
    that stopped half way is ignored and its files are landed again.
    """
    spark = feed.sparkSession
    log = read_existing(spark, f"{out_dir}/landed_files")
    fresh = feed if log is None else feed.join(log.select("file_name").distinct(), "file_name", "left_anti")
    run_id = uuid.uuid4().hex
    tag = F.lit(run_id).alias("run_id")
    contracts.clean_feed(fresh).select("*", tag).write.mode("append").partitionBy("run_id").parquet(
        f"{out_dir}/clean"
    )
    contracts.feed_rejects(fresh).select("*", tag).write.mode("append").partitionBy("run_id").parquet(
        f"{out_dir}/quarantine"
    )
    fresh.select("file_name").distinct().select("file_name", tag).write.mode("append").parquet(
        f"{out_dir}/landed_files"
    )
    return landed_feed(spark, out_dir)


def reconcile_books(ledger: DataFrame, feed: DataFrame, out_dir: str, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Validate, check integrity without stopping, match and classify; return the outcomes table.

    Writes under ``out_dir``: ``quarantine/ledger``, ``quarantine/feed``,
    ``state`` (per-id roll-ups), ``integrity_gate`` and ``outcomes``.
    """
    tol = matching.check_tolerance(tolerance)
    ledger_q = write_table(contracts.ledger_rejects(ledger), f"{out_dir}/quarantine/ledger")
    feed_q = write_table(contracts.feed_rejects(feed), f"{out_dir}/quarantine/feed")
    state = write_table(
        matching.transaction_state(contracts.clean_ledger(ledger), contracts.clean_feed(feed)), f"{out_dir}/state"
    )
    findings = gate.gate_findings(
        ledger_q.agg(F.count(F.lit(1)).cast("bigint").alias("violations")),
        feed_q.agg(F.count(F.lit(1)).cast("bigint").alias("violations")),
        state.filter(F.col("leg_count") > 0),
        tol,
    )
    write_table(findings, f"{out_dir}/integrity_gate")
    return write_table(matching.outcomes_from_state(state, tol), f"{out_dir}/outcomes")


def reconcile_strict(ledger: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile only if all five integrity checks pass.

    The gate is evaluated before any matching and before anything is
    written. On a failure, ``gate.IntegrityGateError`` names the first
    failing check and its violation count.
    """
    gate.enforce(gate.integrity_gate(ledger, feed))
    return reconcile_books(ledger, feed, out_dir)


def write_report_bundle(
    outcomes: DataFrame, break_types: DataFrame, out_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Write ``breaks.csv``, ``summary.csv`` and ``audit_report.md`` under ``out_dir``.

    Each report is a folder of part files and replaces an earlier one.
    Returns the five summary rows.
    """
    outcomes = outcomes.persist()
    try:
        summary = write_table(reporting.break_summary(outcomes, break_types), f"{out_dir}/_summary_rows")
        reports.write_breaks_csv(matching.break_outcomes(outcomes), f"{out_dir}/breaks.csv")
        reports.write_summary_csv(summary, f"{out_dir}/summary.csv")
        reports.write_single_file(
            reporting.audit_report_lines(outcomes, break_types, run_date), f"{out_dir}/audit_report.md"
        )
    finally:
        outcomes.unpersist()
    return summary


def reconcile_report_bundle(
    ledger: DataFrame, feed: DataFrame, break_types: DataFrame, out_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Reconcile, then write the report bundle; return the break summary."""
    outcomes = reconcile_books(ledger, feed, f"{out_dir}/run")
    return write_report_bundle(outcomes, break_types, f"{out_dir}/reports", run_date)


def reconcile_csv_files(
    ledger_csv: str, feed_csv: str, break_types: DataFrame, out_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Read a ledger and a bank delivery as CSV by header names, reconcile and report."""
    spark = break_types.sparkSession
    ledger = csv.scan_csv(spark, ledger_csv, csv.LEDGER_LANDING, f"{out_dir}/landing/ledger").rows
    feed = csv.scan_csv(spark, feed_csv, csv.FEED_LANDING, f"{out_dir}/landing/feed").rows
    outcomes = reconcile_books(ledger, feed, f"{out_dir}/run")
    write_report_bundle(outcomes, break_types, f"{out_dir}/reports", run_date)
    return outcomes


def date_partitioned_outcomes(ledger: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Outcomes matched across all dates, written partitioned by outcome_date.

    outcome_date is the id's earliest valid entry_date, or for ids without
    legs its earliest valid value_date. Dates only label the result; they
    never split the match. A rebalance before the write spreads each date
    over tasks and splits a hot date.
    """
    result = matching.dated_outcomes(contracts.clean_ledger(ledger), contracts.clean_feed(feed), TOLERANCE)
    return write_table(result.hint("rebalance", "outcome_date"), f"{out_dir}/outcomes", ["outcome_date"])


def at_risk_alerts(dated_outcomes: DataFrame, out_dir: str, threshold: Decimal | str = Decimal("100000.00")) -> DataFrame:
    """Money at risk per outcome date; dates over the threshold are written to ``alerts``."""
    daily = write_table(reporting.at_risk_by_date(dated_outcomes, threshold), f"{out_dir}/daily_at_risk")
    write_table(daily.filter(F.col("alert")), f"{out_dir}/alerts")
    return daily


class SelfTestFailed(AssertionError):
    """Detected break counts differ from the injected ones."""


def orders_fault_selftest(
    events: DataFrame, break_types: DataFrame, out_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Post a ledger and a faulty feed from events, ship them as CSV, reconcile, compare.

    Fails with ``SelfTestFailed`` when any detected count differs from the
    injected one.
    """
    spark = events.sparkSession
    ledger = synth.posted_legs(events)
    feed = synth.injected_feed(events).drop("label")
    csv.export_csv(ledger, csv.ledger_export_columns(), f"{out_dir}/delivery/ledger")
    csv.export_csv(feed, csv.feed_export_columns(), f"{out_dir}/delivery/feed")
    ledger_back = csv.scan_csv(spark, f"{out_dir}/delivery/ledger", csv.LEDGER_EXPORT, f"{out_dir}/landing/ledger").rows
    feed_back = csv.scan_csv(spark, f"{out_dir}/delivery/feed", csv.FEED_EXPORT, f"{out_dir}/landing/feed").rows
    outcomes = reconcile_books(ledger_back, feed_back, f"{out_dir}/run")
    write_report_bundle(outcomes, break_types, f"{out_dir}/reports", run_date)
    comparison = write_table(
        synth.injected_vs_detected(synth.expected_statuses(events), outcomes), f"{out_dir}/injected_vs_detected"
    )
    differing = comparison.filter(F.col("expected") != F.col("detected")).collect()
    if differing:
        raise SelfTestFailed(f"detected breaks differ from injected ones: {[r.asDict() for r in differing]}")
    return comparison
