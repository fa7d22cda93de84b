"""Double-entry checks and roll-ups over the clean ledger.

All inputs are clean legs (see ``operators.contracts.clean_ledger``): a valid
side, an exact cent amount and a defaulted currency. Transactions are grouped
by ``txn_id`` as exact text. Every aggregate here is a sum or count, so Spark
combines each partition before the shuffle and a hot transaction or account
never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import money
from tieout.functions.text import entry_parent
from tieout.schemas import CREDIT, DEBIT, MONEY_SUM, MONEY_TOTAL, TOLERANCE

def zero():
    """Zero as an amount."""
    return money("0.00")


def debit_amount():
    """The leg's amount on the debit side, 0 on the credit side."""
    return F.when(F.col("side") == DEBIT, F.col("amount")).otherwise(zero())


def credit_amount():
    """The leg's amount on the credit side, 0 on the debit side."""
    return F.when(F.col("side") == CREDIT, F.col("amount")).otherwise(zero())


def signed_amount():
    """Debits count up and credits down."""
    return F.when(F.col("side") == DEBIT, F.col("amount")).otherwise(-F.col("amount"))


def ledger_rollup(legs: DataFrame) -> DataFrame:
    """Sum of debit legs per transaction, the internal side of the match."""
    return legs.groupBy("txn_id").agg(F.sum(debit_amount()).cast(MONEY_SUM).alias("internal_amount"))


def transaction_totals(legs: DataFrame) -> DataFrame:
    """Leg count, debits and credits per transaction, in one aggregate."""
    return legs.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.sum(debit_amount()).cast(MONEY_SUM).alias("debits"),
        F.sum(credit_amount()).cast(MONEY_SUM).alias("credits"),
    )


def _out_of_balance(tolerance: Decimal):
    return F.abs(F.col("debits") - F.col("credits")) > money(tolerance)


def short_transactions(legs: DataFrame) -> DataFrame:
    """Transactions with fewer than two valid legs."""
    return transaction_totals(legs).filter(F.col("leg_count") < 2).select("txn_id", "leg_count")


def unbalanced_transactions(legs: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Transactions of two or more legs whose debits and credits differ by more than the tolerance."""
    return (
        transaction_totals(legs)
        .filter((F.col("leg_count") >= 2) & _out_of_balance(tolerance))
        .select("txn_id", "debits", "credits")
    )


def transaction_violations(legs: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Every transaction failing a check, named by the first check it fails."""
    violation = F.when(F.col("leg_count") < 2, F.lit("too_few_legs")).when(
        _out_of_balance(tolerance), F.lit("unbalanced")
    )
    return (
        transaction_totals(legs)
        .withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
        .select("txn_id", "violation", "leg_count", "debits", "credits")
    )


def transactions(legs: DataFrame) -> DataFrame:
    """Nested transactions: legs sorted by entry_id, leg count and value.

    A transaction's legs are one array, so a group's size is the number of
    legs in one transaction; counts and value are partial aggregates.
    """
    sort_key = F.struct("entry_id", "side", "amount", "account", "entry_date", "currency")
    grouped = legs.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.sum(debit_amount()).cast(MONEY_SUM).alias("value"),
        F.array_sort(F.collect_list(sort_key)).alias("sorted_legs"),
    )

    def as_leg(x):
        return F.struct(
            x["entry_id"].alias("entry_id"),
            x["entry_date"].alias("entry_date"),
            x["account"].alias("account"),
            x["side"].alias("side"),
            x["amount"].alias("amount"),
            x["currency"].alias("currency"),
        )

    return grouped.select("txn_id", "leg_count", "value", F.transform("sorted_legs", as_leg).alias("legs"))


def account_balances(legs: DataFrame) -> DataFrame:
    """Debits minus credits per account text; zero nets are kept."""
    return legs.groupBy("account").agg(F.sum(signed_amount()).cast(MONEY_SUM).alias("net"))


def global_balance(legs: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """One row: the whole ledger's net and whether it is within the tolerance."""
    net = F.coalesce(F.sum(signed_amount()), zero()).cast(MONEY_TOTAL)
    return legs.agg(net.alias("net")).withColumn("balanced", F.abs(F.col("net")) <= money(tolerance))


def foreign_legs(legs: DataFrame) -> DataFrame:
    """Transactions, nested by entry-id parent, holding legs of other transactions.

    Pairs are de-duplicated before grouping, so each group holds only the
    distinct foreign ids of one parent.
    """
    return (
        legs.select(entry_parent(F.col("entry_id")).alias("parent"), "txn_id")
        .filter(F.col("txn_id") != F.col("parent"))
        .distinct()
        .groupBy("parent")
        .agg(F.array_sort(F.collect_list("txn_id")).alias("foreign_ids"))
        .withColumnRenamed("parent", "txn_id")
    )


def trial_balance(legs: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per account and calendar month.

    An account has a row for every month from its first on in which any account has a leg. Legs are
    summed per account and month first, so the running balance and the months in between work on at
    most one row per account and month, however busy the account is.
    """
    dated = legs.withColumn("month", F.trunc("entry_date", "month"))
    months = dated.select("month").distinct().agg(F.collect_list("month")).scalar()
    by_month = Window.partitionBy("account").orderBy("month")
    active = (
        dated.groupBy("account", "month")
        .agg(F.sum(debit_amount()).cast(MONEY_SUM).alias("debits"), F.sum(credit_amount()).cast(MONEY_SUM).alias("credits"))
        .withColumn("balance", F.sum(F.col("debits") - F.col("credits")).over(by_month).cast(MONEY_SUM))
        .withColumn("next_month", F.lead("month").over(by_month))
        .withColumn("months", months)
    )
    until_next = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("next_month").isNull() | (m < F.col("next_month"))))
    every = active.withColumn("shown", F.explode(until_next)).withColumn("is_active", F.col("shown") == F.col("month"))
    debits = F.when(F.col("is_active"), F.col("debits")).otherwise(zero()).cast(MONEY_SUM)
    credits = F.when(F.col("is_active"), F.col("credits")).otherwise(zero()).cast(MONEY_SUM)
    return every.select(
        "account",
        F.col("shown").alias("month"),
        (F.col("balance") - debits + credits).cast(MONEY_SUM).alias("opening"),
        debits.alias("debits"),
        credits.alias("credits"),
        F.col("balance").alias("closing"),
    )
