"""Jobs over a folder of landing tables, each called as ``job(spark, folder)``.

``folder`` holds ``ledger_entries.parquet``, ``settlement_feed.parquet``,
``break_types.parquet`` and, for posting and the self-test,
``orders.parquet``. Jobs that write keep their output in a folder of
their own (see ``sources.paths``). Read-only jobs return a lazy DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import utc_day
from tieout.operators import assignment, audit, contracts, corrections, delays, followup, gate, history, ledger, matching, reporting, synth
from tieout.operators.ordering import with_positions
from tieout.plans import incremental, jobs
from tieout.schemas import OUTCOME_COLUMNS, TOLERANCE
from tieout.sources import csv, reports
from tieout.sources.paths import job_dir
from tieout.sources.tables import break_types_in, feed_in, ledger_in, orders_in


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.clean_ledger(ledger_in(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.clean_feed(feed_in(spark, folder))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return matching.reconcile(_legs(spark, folder), _records(spark, folder))


# Contracts and cent amounts.


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row that breaks a leg rule, with all the rules it breaks, for quarantine."""
    return contracts.ledger_rejects(ledger_in(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every settlement record that breaks a record rule, with all the rules it breaks."""
    return contracts.feed_rejects(feed_in(spark, folder))


def ledger_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected ledger rows per rule, plus rows breaking any rule and all rows."""
    return contracts.ledger_reject_counts(ledger_in(spark, folder))


def feed_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected settlement records per rule, plus records breaking any rule and all records."""
    return contracts.feed_reject_counts(feed_in(spark, folder))


def feed_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Records received and rejected per delivery file and rule, to chase bad deliveries."""
    return contracts.feed_quality_by_file(feed_in(spark, folder))


def ledger_amount_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid leg's stored double beside its exact cent amount."""
    return contracts.ledger_amount_cents(ledger_in(spark, folder))


def feed_amount_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record's amount text beside its exact cent amount."""
    return contracts.feed_amount_cents(feed_in(spark, folder))


def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ledger: valid legs typed into the clean table, the rest quarantined with reasons."""
    clean, _ = jobs.ingest_ledger(ledger_in(spark, folder), job_dir(spark, "ledger_ingest", folder))
    return clean


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed once per delivery file: clean table and quarantine; reruns add nothing."""
    clean, _ = jobs.ingest_feed(feed_in(spark, folder), job_dir(spark, "feed_ingest", folder))
    return clean


# Ledger checks.


def ledger_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of debit legs per transaction, the internal side of the match."""
    return ledger.ledger_rollup(_legs(spark, folder))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid legs nested per transaction, sorted by entry id, with leg count and value."""
    return ledger.transactions(_legs(spark, folder))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Debits minus credits per account text, zero nets kept."""
    return ledger.account_balances(_legs(spark, folder))


def global_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger's net and whether it is within one cent of zero."""
    return ledger.global_balance(_legs(spark, folder))


def short_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with fewer than two valid legs."""
    return ledger.short_transactions(_legs(spark, folder))


def unbalanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose debits and credits differ by more than one cent."""
    return ledger.unbalanced_transactions(_legs(spark, folder))


def transaction_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction failing a per-transaction check, named by the first check."""
    return ledger.transaction_violations(_legs(spark, folder))


def foreign_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, nested by entry-id parent, that hold legs of other transactions."""
    return ledger.foreign_legs(_legs(spark, folder))


def integrity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The five integrity checks with violation counts and pass flags; all are evaluated."""
    return gate.integrity_gate(ledger_in(spark, folder), feed_in(spark, folder))


# Matching.


def feed_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Settled count and largest settled amount per transaction id, the bank side of the match."""
    return matching.feed_rollup(_records(spark, folder))


def outer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Both roll-ups side by side for every id seen on either side, before classification."""
    return matching.outer_match(_legs(spark, folder), _records(spark, folder))


def reconcile_books(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: quarantine, gate findings and the outcomes table."""
    return jobs.reconcile_books(ledger_in(spark, folder), feed_in(spark, folder), job_dir(spark, "reconcile_books", folder))


def reconcile_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile only if every integrity check passes; otherwise raise naming the first failure."""
    return jobs.reconcile_strict(ledger_in(spark, folder), feed_in(spark, folder), job_dir(spark, "reconcile_strict", folder))


def reconcile_at_tolerance(spark: SparkSession, folder: str, tolerance: Decimal | str = TOLERANCE) -> DataFrame:
    """Outcomes under a chosen amount tolerance, repeated on every row."""
    return matching.reconcile_at_tolerance(_legs(spark, folder), _records(spark, folder), tolerance)


def matched_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes that reconcile cleanly."""
    return matching.matched_outcomes(_outcomes(spark, folder))


def break_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes that do not reconcile, with break type and money at risk."""
    return matching.break_outcomes(_outcomes(spark, folder))


def ordered_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """All outcomes numbered 1..N by status, then transaction id."""
    return with_positions(_outcomes(spark, folder), ["status", "txn_id"]).select("position", *OUTCOME_COLUMNS)


def date_partitioned_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes matched across all dates and written partitioned by outcome date."""
    return jobs.date_partitioned_outcomes(
        ledger_in(spark, folder), feed_in(spark, folder), job_dir(spark, "date_partitioned_outcomes", folder)
    )


def at_risk_alert(spark: SparkSession, folder: str, threshold: Decimal | str = Decimal("100000.00")) -> DataFrame:
    """Money at risk per outcome date, with alert records for dates over the threshold."""
    out = job_dir(spark, "at_risk_alert", folder)
    dated = jobs.date_partitioned_outcomes(ledger_in(spark, folder), feed_in(spark, folder), f"{out}/dated")
    return jobs.at_risk_alerts(dated, out, threshold)


def incremental_outcome_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the folder's outcome store up to date, in weekly batches, with the rows that arrived since the last call."""
    store = incremental.OutcomeStore(spark, job_dir(spark, "incremental_outcome_merge", folder))
    return incremental.catch_up(store, ledger_in(spark, folder), feed_in(spark, folder))


# Reports.


def break_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and amounts per break type in report order, then the total."""
    return reporting.break_summary(_outcomes(spark, folder), break_types_in(spark, folder))


def headline(spark: SparkSession, folder: str) -> DataFrame:
    """Money at risk, clean reconciled amount and key counts, in one row."""
    return reporting.headline(_outcomes(spark, folder))


def breaks_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Broken transactions and money at risk per ledger account and break type, for routing to account owners."""
    return reporting.breaks_by_account(_legs(spark, folder), _records(spark, folder))


def break_aging(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Open breaks per age bucket and break type, so the oldest unsettled items are chased first.

    Ages run to ``as_of``, by default the last UTC day on which a leg or record arrived: a single
    mistyped booking date can't make every break look old.
    """
    if as_of is None:
        posted = ledger_in(spark, folder).select(utc_day(F.col("posted_at")).alias("day"))
        received = feed_in(spark, folder).select(utc_day(F.col("received_at")).alias("day"))
        as_of = posted.unionByName(received).agg(F.max("day")).scalar()
    return reporting.break_aging(matching.dated_outcomes(_legs(spark, folder), _records(spark, folder)), as_of)


def settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Matched transactions per number of days from booking to settlement, to spot slow settlement."""
    return followup.settlement_lag(matching.booked_and_settled(_legs(spark, folder), _records(spark, folder)))


def duplicate_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each transaction was settled more than once, so that only money really overpaid is reclaimed."""
    return followup.duplicate_causes(_outcomes(spark, folder), _records(spark, folder))


def suggested_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The booked, unsettled transaction that money settled under an unknown id most likely belongs to."""
    return followup.suggested_matches(matching.booked_and_settled(_legs(spark, folder), _records(spark, folder)))


def misquoted_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Open bookings whose money the bank settled under a mistyped id, even one that belongs to another transaction."""
    return corrections.misquoted_settlements(_outcomes(spark, folder), _records(spark, folder))


def combined_settlements(spark: SparkSession, folder: str, most: int = 3) -> DataFrame:
    """Payments under an unknown id that settle several open bookings in one sum."""
    legs, records = _legs(spark, folder), _records(spark, folder)
    return corrections.combined_settlements(matching.booked_and_settled(legs, records), legs, most)


def account_at_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each account held when the bank settled a booking on it, to find payments that it could not cover."""
    return corrections.account_at_settlement(_legs(spark, folder), _records(spark, folder))


def breaks_from_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks whose id also stands on rejected rows, so that bad data is mended before the bank is chased."""
    return followup.breaks_from_rejects(
        _outcomes(spark, folder), ledger_rejects(spark, folder), feed_rejects(spark, folder)
    )


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's opening balance, debits, credits and closing balance per month, for closing the books."""
    return ledger.trial_balance(_legs(spark, folder))


def outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's outcomes with the days on which they stood, so that any past report can be explained."""
    return history.outcome_history(matching.daily_outcomes(_legs(spark, folder), _records(spark, folder)))


def break_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's change in money at risk: breaks open before, new, cleared, remeasured and open at the end."""
    return history.break_rollforward(matching.daily_outcomes(_legs(spark, folder), _records(spark, folder)))


def break_rate_rises(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts on which breaks became more frequent, and since when, to look for the cause there."""
    legs = _legs(spark, folder)
    return history.break_rate_rises(matching.booked_and_settled(legs, _records(spark, folder)), legs)


def one_to_one_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown settlements assigned to open bookings, so that all proposals can be accepted at once."""
    return assignment.one_to_one_matches(matching.booked_and_settled(_legs(spark, folder), _records(spark, folder)))


def mended_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each break before and after mending what the bank re-sent, split or misquoted: the money truly at risk."""
    return corrections.mended_reconciliation(_legs(spark, folder), _records(spark, folder))


def settlement_delay_percentiles(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Store a summary of each day's settlement delays; the delays of most transactions per period, from the summaries alone."""
    waited = delays.settlement_delays(matching.posted_and_received(_legs(spark, folder), _records(spark, folder)))
    path = f"{job_dir(spark, 'settlement_delays', folder)}/days"
    delays.store_summaries(waited, path)
    return delays.delay_percentiles(spark.read.schema(delays.SUMMARY).parquet(path), periods)


def imbalance_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each transaction fails the double-entry checks, so that bookkeepers can correct it."""
    return audit.imbalance_causes(ledger_in(spark, folder))


def circular_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Sums that moved from account to account and back within a month, to check for sham or reversed bookings."""
    return audit.circular_bookings(_legs(spark, folder))


def breaks_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the break detail file in reporting order and return its lines."""
    path = f"{job_dir(spark, 'breaks_csv', folder)}/breaks.csv"
    return reports.write_breaks_csv(matching.break_outcomes(_outcomes(spark, folder)), path)


def summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one-file break summary and return its six lines."""
    summary = reporting.break_summary(_outcomes(spark, folder), break_types_in(spark, folder))
    return reports.write_summary_csv(summary, f"{job_dir(spark, 'summary_csv', folder)}/summary.csv")


def audit_report(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Write the Markdown audit report for a run date (default today) and return its lines."""
    lines = reporting.audit_report_lines(_outcomes(spark, folder), break_types_in(spark, folder), run_date)
    return reports.write_single_file(lines, f"{job_dir(spark, 'audit_report', folder)}/audit_report.md")


def reconcile_report_bundle(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Reconcile, then write the breaks file, summary file and audit report together."""
    return jobs.reconcile_report_bundle(
        ledger_in(spark, folder),
        feed_in(spark, folder),
        break_types_in(spark, folder),
        job_dir(spark, "reconcile_report_bundle", folder),
        run_date,
    )


def ledger_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean ledger as CSV in the delivered layout and read the lines back."""
    path = f"{job_dir(spark, 'ledger_csv_export', folder)}/ledger.csv"
    return csv.export_csv(_legs(spark, folder), csv.ledger_export_columns(), path)


def feed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean feed as CSV in the delivered layout and read the lines back."""
    path = f"{job_dir(spark, 'feed_csv_export', folder)}/feed.csv"
    return csv.export_csv(_records(spark, folder), csv.feed_export_columns(), path)


# Posting and fault injection.


def posted_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Post every order as a balanced debit and credit, for testing matching at scale."""
    return synth.posted_legs(orders_in(spark, folder))


def injected_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A bank feed for the same orders with labelled faults injected."""
    return synth.injected_feed(orders_in(spark, folder))


def injected_vs_detected(spark: SparkSession, folder: str) -> DataFrame:
    """Injected break counts beside the counts reconciliation detects."""
    events = orders_in(spark, folder)
    outcomes = matching.reconcile(synth.posted_legs(events), synth.injected_feed(events))
    return synth.injected_vs_detected(synth.expected_statuses(events), outcomes)


def orders_fault_selftest(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Post, inject, ship as CSV, reconcile and report; fail if any count differs."""
    return jobs.orders_fault_selftest(
        orders_in(spark, folder), break_types_in(spark, folder), job_dir(spark, "orders_fault_selftest", folder), run_date
    )
