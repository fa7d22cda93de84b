"""Post business events into a ledger and derive a labelled faulty feed.

Any table with a non-negative integer key, a positive price and a date can
stand in for real postings. Every fault is a pure function of the key, so
the generated tables do not depend on partitioning, and each event's
intended outcome is known in advance. Both outputs are narrow projections of
the events: no shuffle is involved.

With k the key and c the price in whole cents, b = k mod 100 picks the
fault and e = (k div 100) mod 5 refines bucket 99:

====================  =======================================  ===============
bucket                bank records (cents)                     intended status
====================  =======================================  ===============
b 0-79                settled c                                MATCHED
b 80-85               settled c + d (even k) or c - d,         AMOUNT_MISMATCH
                      d = 100 + k mod 7401
b 86-90               pending c                                STUCK_UNSETTLED
b 91-93               settled c twice                          DUPLICATE
b 94-97               settled c, no ledger side                EXCESS_CREDIT
b 98                  none                                     STUCK_UNSETTLED
b 99, e 0             settled c + 1                            MATCHED
b 99, e 1             settled c + 2                            AMOUNT_MISMATCH
b 99, e 2             pending c, no ledger side                EXCESS_CREDIT
b 99, e 3             settled c, c and c + 500                 DUPLICATE
b 99, e 4             settled c and pending c                  MATCHED
====================  =======================================  ===============
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import padded_id

from tieout.schemas import (
    AMOUNT_MISMATCH,
    CREDIT,
    DEBIT,
    DUPLICATE,
    EXCESS_CREDIT,
    MATCHED,
    MONEY,
    PENDING,
    SETTLED,
    STATUSES,
    STUCK_UNSETTLED,
)

# Account names by index 0 to 7.
ACCOUNTS = (
    "1000:cash",
    "1100:accounts_receivable",
    "2000:accounts_payable",
    "4000:revenue",
    "5000:cost_of_goods_sold",
    "6000:operating_expense",
    "2100:customer_wallet",
    "3000:settlement_clearing",
)


def _keyed(events: DataFrame, key: str, price: str, date: str) -> DataFrame:
    k = F.col(key).cast("bigint")
    return events.filter(
        (F.col(key) >= 0) & F.col(date).isNotNull() & (F.col(price) > 0)
    ).select(
        k.alias("k"),
        (F.col(price).try_cast("decimal(20,2)") * 100).cast("bigint").alias("c"),
        F.pmod(k, F.lit(100)).alias("b"),
        F.pmod(F.call_function("div", k, F.lit(100)), F.lit(5)).alias("e"),
        F.col(date).cast("date").alias("day"),
    )


def _has_ledger_side() -> Column:
    b, e = F.col("b"), F.col("e")
    return ~(b.between(94, 97) | ((b == 99) & (e == 2)))


def _txn_id() -> Column:
    return F.when(_has_ledger_side(), padded_id("TXN-", F.col("k"))).otherwise(padded_id("TXN-ORPHAN-", F.col("k")))


def intended_status() -> Column:
    """The status an event's ledger and feed are built to produce."""
    b, e = F.col("b"), F.col("e")
    return (
        F.when(b < 80, F.lit(MATCHED))
        .when(b < 86, F.lit(AMOUNT_MISMATCH))
        .when(b < 91, F.lit(STUCK_UNSETTLED))
        .when(b < 94, F.lit(DUPLICATE))
        .when(b < 98, F.lit(EXCESS_CREDIT))
        .when(b == 98, F.lit(STUCK_UNSETTLED))
        .when(e == 0, F.lit(MATCHED))
        .when(e == 1, F.lit(AMOUNT_MISMATCH))
        .when(e == 2, F.lit(EXCESS_CREDIT))
        .when(e == 3, F.lit(DUPLICATE))
        .otherwise(F.lit(MATCHED))
    )


def _dollars(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def _account(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(a) for a in ACCOUNTS]), (index + 1).cast("int"))


def posted_legs(events: DataFrame, key: str = "o_orderkey", price: str = "o_totalprice", date: str = "o_orderdate") -> DataFrame:
    """Balanced legs: a debit and a credit of c cents per event with a ledger side.

    Every seventh key splits its debit into a third and the rest.
    """
    keyed = _keyed(events, key, price, date).filter(_has_ledger_side()).withColumn("txn_id", padded_id("TXN-", F.col("k")))
    k, c = F.col("k"), F.col("c")
    debit_index = F.pmod(k, F.lit(8))
    credit_index = F.pmod(debit_index + 1 + F.pmod(F.call_function("div", k, F.lit(8)), F.lit(7)), F.lit(8))
    txn = F.col("txn_id")

    def leg(suffix: str, side: str, index: Column, cents: Column) -> Column:
        return F.struct(
            F.concat(txn, F.lit(suffix)).alias("entry_id"),
            txn.alias("txn_id"),
            F.col("day").alias("entry_date"),
            _account(index).alias("account"),
            F.lit(side).alias("side"),
            _dollars(cents).alias("amount"),
            F.lit("USD").alias("currency"),
        )

    third = F.call_function("div", c, F.lit(3))
    legs = F.when(
        F.pmod(k, F.lit(7)) == 0,
        F.array(
            leg("-D", DEBIT, debit_index, third),
            leg("-D2", DEBIT, debit_index, c - third),
            leg("-C", CREDIT, credit_index, c),
        ),
    ).otherwise(F.array(leg("-D", DEBIT, debit_index, c), leg("-C", CREDIT, credit_index, c)))
    return keyed.select(F.inline(legs))


def injected_feed(events: DataFrame, key: str = "o_orderkey", price: str = "o_totalprice", date: str = "o_orderdate") -> DataFrame:
    """Bank records for the same events with the faults of the bucket table, labelled."""
    keyed = _keyed(events, key, price, date).withColumn("txn_id", _txn_id()).withColumn("label", intended_status())
    k, c, b, e = F.col("k"), F.col("c"), F.col("b"), F.col("e")
    drift = 100 + F.pmod(k, F.lit(7401))
    mismatch = F.when(F.pmod(k, F.lit(2)) == 0, c + drift).otherwise(c - drift)

    def rec(status: str, cents: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), cents.alias("cents"))

    records = (
        F.when(b < 80, F.array(rec(SETTLED, c)))
        .when(b < 86, F.array(rec(SETTLED, mismatch)))
        .when(b < 91, F.array(rec(PENDING, c)))
        .when(b < 94, F.array(rec(SETTLED, c), rec(SETTLED, c)))
        .when(b < 98, F.array(rec(SETTLED, c)))
        .when(b == 98, F.array().cast("array<struct<status:string,cents:bigint>>"))
        .when(e == 0, F.array(rec(SETTLED, c + 1)))
        .when(e == 1, F.array(rec(SETTLED, c + 2)))
        .when(e == 2, F.array(rec(PENDING, c)))
        .when(e == 3, F.array(rec(SETTLED, c), rec(SETTLED, c), rec(SETTLED, c + 500)))
        .otherwise(F.array(rec(SETTLED, c), rec(PENDING, c)))
    )
    exploded = keyed.select("txn_id", "day", "label", F.posexplode(records).alias("n", "r"))
    base = F.concat(F.lit("EXT-"), F.col("txn_id"))
    return exploded.select(
        F.when(F.col("n") == 0, base).otherwise(F.concat(base, F.lit("-"), (F.col("n") + 1).cast("string"))).alias(
            "record_id"
        ),
        "txn_id",
        F.col("day").alias("value_date"),
        _dollars(F.col("r.cents")).alias("amount"),
        F.col("r.status").alias("status"),
        F.lit("USD").alias("currency"),
        "label",
    )


def expected_statuses(events: DataFrame, key: str = "o_orderkey", price: str = "o_totalprice", date: str = "o_orderdate") -> DataFrame:
    """Intended status of every usable event."""
    return _keyed(events, key, price, date).select(intended_status().alias("status"))


def injected_vs_detected(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per status, the injected count beside the detected count; all five statuses."""
    spark = outcomes.sparkSession
    statuses = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, ord int")
    want = expected.groupBy("status").agg(F.count(F.lit(1)).alias("expected"))
    got = outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("detected"))
    return (
        statuses.join(want, "status", "left")
        .join(got, "status", "left")
        .select(
            "status",
            F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
            F.coalesce(F.col("detected"), F.lit(0)).cast("bigint").alias("detected"),
        )
    )
