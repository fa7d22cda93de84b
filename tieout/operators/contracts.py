"""Leg and record contracts.

Every rule is a boolean column that is never NULL, so a row breaks a rule
exactly when its column is true. Each rejected row lists all the rules it
breaks, not only the first one, so the quarantine tells the whole story.
A row breaking no rule is valid. Only valid rows, with exact cent amounts,
reach the roll-ups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import iso_date
from tieout.functions.money import feed_amount_ok, feed_cents, ledger_amount_ok, ledger_cents
from tieout.functions.text import default_currency
from tieout.schemas import CREDIT, DEBIT, FEED_RULES, LEDGER_RULES, PENDING, SETTLED


def ledger_rules() -> list[tuple[str, Column]]:
    """(rule name, holds) for every ledger leg rule, in report order.

    ``holds`` is NULL when a field it needs is NULL; callers treat that as
    broken. Written this way, the valid-row filter pushes ``IS NOT NULL``,
    ``IN`` and range tests down to the Parquet scan.
    """
    rules = [
        ("missing_entry_id", F.col("entry_id") != F.lit("")),
        ("missing_txn_id", F.col("txn_id") != F.lit("")),
        ("missing_entry_date", F.col("entry_date").isNotNull()),
        ("missing_account", F.col("account") != F.lit("")),
        ("bad_side", F.col("side").isin(DEBIT, CREDIT)),
        ("bad_amount", ledger_amount_ok(F.col("amount"))),
    ]
    assert tuple(name for name, _ in rules) == LEDGER_RULES
    return rules


def feed_rules() -> list[tuple[str, Column]]:
    """(rule name, holds) for every settlement record rule, in report order."""
    rules = [
        ("missing_record_id", F.col("record_id") != F.lit("")),
        ("missing_txn_id", F.col("txn_id") != F.lit("")),
        ("bad_value_date", iso_date(F.col("value_date")).isNotNull()),
        ("bad_amount", feed_amount_ok(F.col("amount"))),
        ("bad_status", F.col("status").isin(SETTLED, PENDING)),
    ]
    assert tuple(name for name, _ in rules) == FEED_RULES
    return rules


def _broken(rules: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    return [(name, ~F.coalesce(holds, F.lit(False))) for name, holds in rules]


def ledger_violations() -> list[tuple[str, Column]]:
    """(rule name, broken) for every ledger leg rule; ``broken`` is never NULL."""
    return _broken(ledger_rules())


def feed_violations() -> list[tuple[str, Column]]:
    """(rule name, broken) for every settlement record rule; ``broken`` is never NULL."""
    return _broken(feed_rules())


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def _any_broken(rules: list[tuple[str, Column]]) -> Column:
    return reduce(lambda a, b: a | b, [broken for _, broken in rules])


def _all_hold(rules: list[tuple[str, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [holds for _, holds in rules])


def is_valid_leg() -> Column:
    """Whether a ledger row breaks no leg rule; never NULL."""
    return ~_any_broken(ledger_violations())


def ledger_rejects(ledger: DataFrame) -> DataFrame:
    """Every ledger row breaking a leg rule, with all rules it breaks."""
    rules = ledger_violations()
    return ledger.filter(_any_broken(rules)).select(
        "entry_id", "txn_id", "posted_at", _reasons(rules).alias("reasons")
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every feed row breaking a record rule, with all rules it breaks."""
    rules = feed_violations()
    return feed.filter(_any_broken(rules)).select(
        "record_id", "txn_id", "file_name", _reasons(rules).alias("reasons")
    )


def valid_legs(ledger: DataFrame) -> DataFrame:
    """Ledger rows breaking no leg rule, as landed."""
    return ledger.filter(_all_hold(ledger_rules()))


def valid_records(feed: DataFrame) -> DataFrame:
    """Feed rows breaking no record rule, as landed."""
    return feed.filter(_all_hold(feed_rules()))


def ledger_amount_cents(ledger: DataFrame) -> DataFrame:
    """Each valid leg's stored double beside its exact cent amount."""
    return valid_legs(ledger).select(
        "entry_id",
        "txn_id",
        F.col("amount").alias("raw_amount"),
        ledger_cents(F.col("amount")).alias("amount"),
    )


def feed_amount_cents(feed: DataFrame) -> DataFrame:
    """Each valid record's amount text beside its exact cent amount."""
    return valid_records(feed).select(
        "record_id",
        "txn_id",
        F.col("amount").alias("raw_amount"),
        feed_cents(F.col("amount")).alias("amount"),
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Valid legs, typed: cent amounts and a defaulted currency."""
    return valid_legs(ledger).select(
        "entry_id",
        "txn_id",
        "entry_date",
        "account",
        "side",
        ledger_cents(F.col("amount")).alias("amount"),
        default_currency(F.col("currency")).alias("currency"),
        "posted_at",
        "batch_id",
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Valid records, typed: parsed dates, cent amounts, defaulted currency."""
    return valid_records(feed).select(
        "record_id",
        "txn_id",
        iso_date(F.col("value_date")).alias("value_date"),
        feed_cents(F.col("amount")).alias("amount"),
        "status",
        default_currency(F.col("currency")).alias("currency"),
        "received_at",
        "file_name",
    )


def _reject_counts(table: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    # One pass, one row of counters, then unpivoted into one row per rule.
    counters = [F.count_if(broken).alias(name) for name, broken in rules]
    counters.append(F.count_if(_any_broken(rules)).alias("ANY"))
    counters.append(F.count(F.lit(1)).alias("ALL"))
    names = [name for name, _ in rules] + ["ANY", "ALL"]
    return table.agg(*counters).unpivot([], names, "rule", "rejected_rows").select(
        "rule", F.col("rejected_rows").cast("bigint")
    )


def ledger_reject_counts(ledger: DataFrame) -> DataFrame:
    """Rejected ledger rows per rule, plus ANY and ALL; zero-filled."""
    return _reject_counts(ledger, ledger_violations())


def feed_reject_counts(feed: DataFrame) -> DataFrame:
    """Rejected feed rows per rule, plus ANY and ALL; zero-filled."""
    return _reject_counts(feed, feed_violations())


def feed_quality_by_file(feed: DataFrame) -> DataFrame:
    """Per delivery file: records received, records rejected, and rejections per rule.

    One aggregate grouped by file name, combined in each map task, so a
    delivery file holding most of the rows is no harder than any other.
    """
    rules = feed_violations()
    return feed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(_any_broken(rules)).cast("bigint").alias("rejected"),
        *[F.count_if(broken).cast("bigint").alias(name) for name, broken in rules],
    )
