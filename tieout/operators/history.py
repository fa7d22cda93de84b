"""How outcomes changed from day to day.

``outcome_history`` and ``break_rollforward`` follow legs and records as they arrived, ``break_rate_rises`` goes by booking dates. The first two start from ``matching.daily_outcomes``: one row per transaction id and UTC day on which
something arrived for it. That is as much as ever meets in one place, however busy an id is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.ledger import zero
from tieout.schemas import BREAK_TYPES, MATCHED, MONEY_TOTAL, OUTCOME_COLUMNS


def outcome_history(daily_outcomes: DataFrame) -> DataFrame:
    """Each id's outcomes with the days ``valid_from`` to ``valid_to`` on which they stood.

    The current outcome has no ``valid_to``. Days on which an id's outcome stayed as it was start no new row.
    """
    by_day = Window.partitionBy("txn_id").orderBy("day")
    outcome = F.struct(*[name for name in OUTCOME_COLUMNS if name != "txn_id"])
    changed = daily_outcomes.withColumn("same", F.lag(outcome).over(by_day).eqNullSafe(outcome)).where(~F.col("same"))
    return changed.select(
        "txn_id",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
        *[name for name in OUTCOME_COLUMNS if name != "txn_id"],
    )


def break_rollforward(daily_outcomes: DataFrame) -> DataFrame:
    """Per day and break type: breaks open before, new, cleared, remeasured and open at the end.

    A break that turns into another type is cleared under the old type and new under the other. Days on
    which nothing arrived have no rows.
    """
    by_day = Window.partitionBy("txn_id").orderBy("day")
    moves = daily_outcomes.select(
        "day",
        "status",
        "break_amount",
        F.lag("status", 1, "").over(by_day).alias("old_status"),
        F.lag("break_amount").over(by_day).alias("old_amount"),
    )
    # After the step above, because its windows must not see each row once per type.
    moves = moves.withColumn("break_type", F.explode(F.array(*[F.lit(name) for name in BREAK_TYPES])))
    is_now, was = F.col("status") == F.col("break_type"), F.col("old_status") == F.col("break_type")

    def total(condition, amount):
        return F.coalesce(F.sum(F.when(condition, amount)), zero()).cast(MONEY_TOTAL)

    changes = moves.groupBy("day", "break_type").agg(
        F.count_if(is_now & ~was).alias("new_count"),
        F.count_if(was & ~is_now).alias("cleared_count"),
        total(is_now & ~was, F.col("break_amount")).alias("new_amount"),
        total(was & ~is_now, F.col("old_amount")).alias("cleared_amount"),
        total(is_now & was, F.col("break_amount") - F.col("old_amount")).alias("remeasured_amount"),
    )
    # From here on there is one row per day and break type.
    so_far = Window.partitionBy("break_type").orderBy("day")
    count_change = F.col("new_count") - F.col("cleared_count")
    amount_change = F.col("new_amount") - F.col("cleared_amount") + F.col("remeasured_amount")
    closing = changes.withColumn("closing_count", F.sum(count_change).over(so_far)).withColumn(
        "closing_amount", F.sum(amount_change).over(so_far).cast(MONEY_TOTAL)
    )
    return closing.select(
        "day",
        "break_type",
        (F.col("closing_count") - count_change).alias("opening_count"),
        "new_count",
        "cleared_count",
        "closing_count",
        (F.col("closing_amount") - amount_change).cast(MONEY_TOTAL).alias("opening_amount"),
        "new_amount",
        "cleared_amount",
        "remeasured_amount",
        "closing_amount",
    )


def break_rate_rises(outcomes: DataFrame, legs: DataFrame, sudden_from: float = 10.0) -> DataFrame:
    """The date from which breaks became more frequent on each account, if they ever did.

    ``outcomes`` come with ``booked_on``. Each date splits an account's bookings in two. Of the dates with a larger share of breaks from then on, the
    one that splits best has the highest likelihood ratio, its ``score``; from ``sudden_from`` on a rise is ``sudden``. Bookings are summed per account and date
    first, so a busy account has no more rows than days.
    """
    booked = outcomes.select("txn_id", "booked_on", (F.col("status") != MATCHED).cast("bigint").alias("broken"))
    daily = (
        legs.select("txn_id", "account").distinct().join(booked, "txn_id")
        .groupBy("account", "booked_on").agg(F.count("*").alias("bookings"), F.sum("broken").alias("broken"))
    )
    account = Window.partitionBy("account")
    earlier = account.orderBy("booked_on").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "account",
        "booked_on",
        F.sum("bookings").over(earlier).alias("n1"),
        F.sum("broken").over(earlier).alias("b1"),
        F.sum("bookings").over(account).alias("n"),
        F.sum("broken").over(account).alias("b"),
    ).select("*", (F.col("n") - F.col("n1")).alias("n2"), (F.col("b") - F.col("b1")).alias("b2"))

    def weight(broken: str, bookings: str):
        return F.when(F.col(broken) > 0, F.col(broken) * F.log(F.col(broken) / F.col(bookings))).otherwise(F.lit(0.0))

    rises = split.where("n1 > 0 AND b2 * n1 > b1 * n2").select(
        "account",
        F.col("booked_on").alias("rise_date"),
        (F.col("b1") / F.col("n1")).alias("rate_before"),
        (F.col("b2") / F.col("n2")).alias("rate_after"),
        (weight("b1", "n1") + weight("b2", "n2") - weight("b", "n")).alias("score"),
    )
    # The smallest of these has the highest score, on ties the earliest date.
    best = F.min(F.struct((-F.col("score")).alias("order"), "rise_date", "rate_before", "rate_after", "score")).alias("best")
    return rises.groupBy("account").agg(best).select(
        "account", "best.rise_date", "best.rate_before", "best.rate_after", "best.score", (F.col("best.score") >= sudden_from).alias("sudden")
    )
