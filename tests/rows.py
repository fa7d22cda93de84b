"""Small raw ledger and feed tables built by the tests, with defaults for unused fields."""

from __future__ import annotations

import datetime as dt

from tieout.schemas import LEDGER_ENTRIES, SETTLEMENT_FEED

DAY = dt.date(2026, 1, 1)
AT = dt.datetime(2026, 1, 1, 12, 0, 0)


def leg(txn_id, side, amount, entry_id=None, account="1000:cash", entry_date=DAY, currency="USD", posted_at=AT, batch_id=1):
    return (entry_id or f"{txn_id}-{side[:1].upper()}", txn_id, entry_date, account, side, amount, currency, posted_at, batch_id)


def pair(txn_id, amount, credit=None, **kw):
    """A debit on cash and a credit on revenue; ``credit`` overrides the credit amount."""
    return [
        leg(txn_id, "debit", amount, **kw),
        leg(txn_id, "credit", amount if credit is None else credit, account="4000:revenue", **kw),
    ]


def record(txn_id, amount, status="settled", record_id=None, value_date="2026-01-01", currency="USD", received_at=AT, file_name="stl_20260101_12.csv"):
    return (record_id or f"EXT-{txn_id}", txn_id, value_date, amount, status, currency, received_at, file_name)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_ENTRIES)


def feed(spark, rows):
    return spark.createDataFrame(rows, SETTLEMENT_FEED)
