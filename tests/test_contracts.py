"""Leg and record contracts: every broken rule is named, and cents are exact."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import feed, leg, ledger, record
from tieout.operators import contracts


def reasons_by_id(df, key):
    return {r[key]: r["reasons"] for r in df.collect()}


def test_ledger_rules_list_every_broken_rule(spark):
    rows = [
        leg("T1", "debit", -5.0, entry_id="neg"),
        leg("T1", "debit", float("nan"), entry_id="nan"),
        leg("T1", "debit", float("inf"), entry_id="inf"),
        leg("T1", "debit", 0.0, entry_id="zero"),
        leg("T1", "debit", 1e16, entry_id="huge"),
        leg("T1", "DEBIT", 10.0, entry_id="case"),
        leg("T1", " debit", 10.0, entry_id="space"),
        leg("T1", "DR", 10.0, entry_id="dr"),
        leg("", "debit", 10.0, entry_id="blank", account=""),
        leg(None, None, None, entry_id="all", entry_date=None, account=None),
        leg("T1", "debit", 0.004, entry_id="tiny"),
        leg("T1", "debit", 12.345, entry_id="third", currency=None),
    ]
    got = reasons_by_id(contracts.ledger_rejects(ledger(spark, rows)), "entry_id")
    assert got == {
        "neg": ["bad_amount"],
        "nan": ["bad_amount"],
        "inf": ["bad_amount"],
        "zero": ["bad_amount"],
        "huge": ["bad_amount"],
        "case": ["bad_side"],
        "space": ["bad_side"],
        "dr": ["bad_side"],
        "blank": ["missing_txn_id", "missing_account"],
        "all": ["missing_txn_id", "missing_entry_date", "missing_account", "bad_side", "bad_amount"],
    }


def test_repeated_rows_are_kept(spark):
    row = leg("T", "sideways", 1.0)
    assert contracts.ledger_rejects(ledger(spark, [row, row])).count() == 2
    good = leg("T", "debit", 1.0)
    assert contracts.clean_ledger(ledger(spark, [good, good])).count() == 2


@pytest.mark.parametrize(
    "raw, cents",
    [(12.345, "12.35"), (2.675, "2.68"), (12.3449, "12.34"), (0.004, "0.00"), (1.005, "1.01"), (1234.5, "1234.50")],
)
def test_ledger_cents_round_half_away_from_shortest_text(spark, raw, cents):
    got = contracts.ledger_amount_cents(ledger(spark, [leg("T", "debit", raw)])).collect()[0]
    assert got["raw_amount"] == raw and got["amount"] == Decimal(cents)


def test_clean_ledger_defaults_currency_only_when_missing(spark):
    rows = [leg("A", "debit", 1.0, currency=None), leg("B", "debit", 1.0, currency=""), leg("C", "debit", 1.0, currency="usd")]
    got = {r["txn_id"]: r["currency"] for r in contracts.clean_ledger(ledger(spark, rows)).collect()}
    assert got == {"A": "USD", "B": "USD", "C": "usd"}


def test_feed_rules(spark):
    rows = [
        record("T", "1,234.50", record_id="comma"),
        record("T", "12.30 USD", record_id="unit"),
        record("T", "NaN", record_id="nan"),
        record("T", "0.00", record_id="zero"),
        record("T", "-5.00", record_id="neg"),
        record("T", "", record_id="empty"),
        record("T", "10000000000000000", record_id="huge"),
        record("T", "12.30", value_date="2026-02-30", record_id="feb30"),
        record("T", "12.30", value_date="2026-8-5", record_id="short"),
        record("T", "12.30", value_date="20260815", record_id="compact"),
        record("T", "12.30", value_date="15/08/2026", record_id="dmy"),
        record("T", "12.30", value_date="2026-08-15\n", record_id="newline"),
        record("T", "12.30", status="Settled", record_id="case"),
        record("T", "12.30", status="settled ", record_id="trail"),
        record("T", "12.30", status="failed", record_id="failed"),
        record("", "abc", status=None, value_date=None, record_id="many"),
        record("T", " 12.30", record_id="padded"),
        record("T", "+7.005", record_id="plus"),
        record("T", "\t1234\r\n", record_id="tabs"),
        record("T", "0.001", record_id="tiny"),
        record("T", "0000000000000000000000012.30", record_id="zeros"),
    ]
    got = reasons_by_id(contracts.feed_rejects(feed(spark, rows)), "record_id")
    assert got == {
        "comma": ["bad_amount"],
        "unit": ["bad_amount"],
        "nan": ["bad_amount"],
        "zero": ["bad_amount"],
        "neg": ["bad_amount"],
        "empty": ["bad_amount"],
        "huge": ["bad_amount"],
        "feb30": ["bad_value_date"],
        "short": ["bad_value_date"],
        "compact": ["bad_value_date"],
        "dmy": ["bad_value_date"],
        "newline": ["bad_value_date"],
        "case": ["bad_status"],
        "trail": ["bad_status"],
        "failed": ["bad_status"],
        "many": ["missing_txn_id", "bad_value_date", "bad_amount", "bad_status"],
    }
    cents = {r["record_id"]: r["amount"] for r in contracts.feed_amount_cents(feed(spark, rows)).collect()}
    assert cents == {
        "padded": Decimal("12.30"),
        "plus": Decimal("7.01"),
        "tabs": Decimal("1234.00"),
        "tiny": Decimal("0.00"),
        "zeros": Decimal("12.30"),
    }


def test_reject_counts_are_zero_filled(spark):
    counts = {r["rule"]: r["rejected_rows"] for r in contracts.ledger_reject_counts(ledger(spark, [])).collect()}
    assert counts == {name: 0 for name in counts} and len(counts) == 8
    rows = [leg("T", "bad", -1.0), leg("T", "debit", 1.0)]
    counts = {r["rule"]: r["rejected_rows"] for r in contracts.ledger_reject_counts(ledger(spark, rows)).collect()}
    assert counts["bad_side"] == 1 and counts["bad_amount"] == 1 and counts["ANY"] == 1 and counts["ALL"] == 2


def test_quality_by_delivery_file(spark):
    rows = [
        record("T1", "10.00", file_name="f1", record_id="a"),
        record("T1", "10.00", file_name="f1", record_id="a"),
        record("T2", "abc", file_name="f1", record_id="b"),
        record("", "1,0", status="failed", file_name="f2", record_id="c"),
    ]
    got = {r["file_name"]: r.asDict() for r in contracts.feed_quality_by_file(feed(spark, rows)).collect()}
    assert (got["f1"]["records"], got["f1"]["rejected"], got["f1"]["bad_amount"]) == (3, 1, 1)
    assert (got["f2"]["records"], got["f2"]["rejected"]) == (1, 1)
    assert (got["f2"]["missing_txn_id"], got["f2"]["bad_amount"], got["f2"]["bad_status"], got["f2"]["bad_value_date"]) == (1, 1, 1, 0)
