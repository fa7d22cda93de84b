"""Declared schemas, statuses, rule names and numeric constants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Money types: one amount, a sum of amounts, and a total of sums.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

# Settled and booked amounts within this distance of each other match.
TOLERANCE = Decimal("0.01")

# Amounts must be strictly below this bound to fit MONEY.
AMOUNT_LIMIT = 10**16

DEFAULT_CURRENCY = "USD"

DEBIT = "debit"
CREDIT = "credit"
SETTLED = "settled"
PENDING = "pending"

MATCHED = "MATCHED"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
STUCK_UNSETTLED = "STUCK_UNSETTLED"
DUPLICATE = "DUPLICATE"
EXCESS_CREDIT = "EXCESS_CREDIT"
TOTAL = "TOTAL"

# Break types in report order (report_order 1 to 4).
BREAK_TYPES = (AMOUNT_MISMATCH, STUCK_UNSETTLED, DUPLICATE, EXCESS_CREDIT)
# Every outcome status, the clean one first.
STATUSES = (MATCHED,) + BREAK_TYPES

# Break aging buckets as (label, fewest days, most days); the last has no upper end.
# Breaks dated after the as-of date fall before them, in AHEAD_OF_AS_OF.
AGING_BUCKETS = (
    ("0-7 days", 0, 7),
    ("8-30 days", 8, 30),
    ("31-60 days", 31, 60),
    ("61-90 days", 61, 90),
    ("over 90 days", 91, None),
)
AHEAD_OF_AS_OF = "after as-of date"

# Ledger leg rules, in the order their names are reported.
LEDGER_RULES = (
    "missing_entry_id",
    "missing_txn_id",
    "missing_entry_date",
    "missing_account",
    "bad_side",
    "bad_amount",
)
# Settlement record rules, in the order their names are reported.
FEED_RULES = (
    "missing_record_id",
    "missing_txn_id",
    "bad_value_date",
    "bad_amount",
    "bad_status",
)

# Integrity checks in the order the gate evaluates them.
GATE_CHECKS = ("ledger_contract", "feed_contract", "leg_count", "txn_balance", "global_balance")

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SETTLEMENT_FEED = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("value_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
    ]
)

BREAK_TYPE_TABLE = T.StructType(
    [
        T.StructField("break_type", T.StringType()),
        T.StructField("report_order", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
    ]
)

CLEAN_LEDGER = T.StructType(
    [
        T.StructField("entry_id", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

CLEAN_FEED = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
    ]
)

FEED_QUARANTINE = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

OUTCOMES = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("internal_amount", MONEY_SUM),
        T.StructField("settled_amount", MONEY),
        T.StructField("settled_count", T.LongType()),
        T.StructField("break_amount", MONEY_SUM),
    ]
)

OUTCOME_COLUMNS = tuple(f.name for f in OUTCOMES.fields)
SUMMARY_COLUMNS = ("report_order", "break_type", "count", "amount")
