"""The best one-to-one assignment of unknown settlements to open bookings.

Ids that share a reference are assigned among themselves. All others can only pair if their amounts are equal and the money came
within some days of the booking. Ids of one amount and day are then interchangeable, so it is enough to know how
many there are: a pass over an amount's days tells how many of each day take part, however many ids it has. Both sides are then numbered by
day, and equal numbers pair.

That is the best assignment. The days between the pairs add up to the settlement days minus the booking days, so
the earliest settlements and the latest bookings should take part, as long as as many pairs as possible remain. Each side can be chosen by
itself, because any largest choice of the one fits any largest choice of the other.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.followup import SETTLEMENT_DAYS, reference, unknown_money, unsettled_booking
from tieout.operators.ordering import with_positions
from tieout.schemas import MONEY_SUM

_PAIRS = "txn_id string, booked_txn_id string"


def partners(days: list[int], own: list[int], others: list[int], reach: int) -> list[int]:
    """How many of each day's ``own`` find a partner among the ``others`` of that day and the ``reach`` days before it.

    ``days`` ascend. Earlier days choose first and take the oldest partner left. That leaves the most for later days.
    """
    left, oldest, taken = list(others), 0, []
    for day, wanted in zip(days, own, strict=True):
        found = 0
        while oldest < len(days) and days[oldest] <= day and found < wanted:
            usable = min(left[oldest], wanted - found) if days[oldest] >= day - reach else 0
            left[oldest] -= usable
            found += usable
            if found < wanted:
                oldest += 1
        taken.append(found)
    return taken


def _numbered_days(group: pd.DataFrame) -> pd.DataFrame:
    """For each day of one amount, how many bookings and settlements take part, and how many did on earlier days."""
    group = group.sort_values("day")
    days, bookings, money = (group[c].tolist() for c in ("day", "bookings", "settlements"))
    settled = partners(days, money, bookings, SETTLEMENT_DAYS)
    booked = partners([-d for d in reversed(days)], bookings[::-1], money[::-1], SETTLEMENT_DAYS)[::-1]
    sides = [
        group[["amount", "day"]].assign(is_open=is_open, taking_part=taken, before=[0, *accumulate(taken)][:-1])
        for is_open, taken in ((True, booked), (False, settled))
    ]
    return pd.concat(sides)


def _by_amount(rest: DataFrame) -> DataFrame:
    """Pairs of equal amount; ``rest`` has txn_id, is_open, amount and day (a number)."""
    counted = rest.groupBy("amount", "day").agg(
        F.count_if("is_open").alias("bookings"), F.count_if(~F.col("is_open")).alias("settlements")
    )
    of_amount = Window.partitionBy("amount")
    both = (F.max("bookings").over(of_amount) > 0) & (F.max("settlements").over(of_amount) > 0)
    schema = "amount decimal(28,2), day int, is_open boolean, taking_part bigint, before bigint"
    plan = counted.withColumn("both", both).where("both").drop("both").groupBy("amount").applyInPandas(_numbered_days, schema).where("taking_part > 0")
    key = ["amount", "day", "is_open"]
    placed = with_positions(rest.join(plan.select(key), key, "left_semi"), [*key, "txn_id"])
    first = placed.groupBy(key).agg(F.min("position").alias("first"))
    place = F.col("position") - F.col("first")
    numbered = placed.join(first.join(plan, key), key).where(place < F.col("taking_part")).withColumn("number", F.col("before") + place)
    booked = numbered.where("is_open").select("amount", "number", F.col("txn_id").alias("booked_txn_id"))
    return numbered.where("NOT is_open").join(booked, ["amount", "number"]).select("txn_id", "booked_txn_id")


def _nearest(group: pd.DataFrame) -> pd.DataFrame:
    """Pair the spellings of one reference so that the days between them add up to the least."""
    group = group.sort_values(["day", "txn_id"])
    few, many = sorted((group[group["is_open"]], group[~group["is_open"]]), key=len)
    a, b = few["day"].to_numpy(dtype=np.int64), many["day"].to_numpy(dtype=np.int64)
    # best[i, j]: the least sum for the first i of the few among the first j of the many.
    best = np.full((len(a) + 1, len(b) + 1), np.iinfo(np.int64).max // 2)
    best[0] = 0
    for i in range(1, len(a) + 1):
        best[i, 1:] = np.minimum.accumulate(best[i - 1, :-1] + np.abs(a[i - 1] - b))
    chosen, j = [], len(b)
    for i in range(len(a), 0, -1):
        while j > i and best[i, j - 1] == best[i, j]:
            j -= 1
        j -= 1
        chosen.append(j)
    pairs = few.assign(other=many["txn_id"].to_numpy()[chosen[::-1]])
    ids = ["txn_id", "other"] if not few["is_open"].any() else ["other", "txn_id"]
    return pairs[ids].set_axis(["txn_id", "booked_txn_id"], axis=1)


def one_to_one_matches(outcomes: DataFrame) -> DataFrame:
    """As many pairs of an unknown settlement and an open booking as there can be, no id twice, with the least days between them.

    Ids that differ only in case or outer spaces pair by REFERENCE. The rest pair by AMOUNT, if the money settled at most
    ``SETTLEMENT_DAYS`` days after a booking of the same amount. ``outcomes`` has ``booked_on`` and ``settled_on``.
    """
    is_open = unsettled_booking()
    sides = outcomes.where(is_open | unknown_money()).select(
        "txn_id",
        reference().alias("reference"),
        is_open.alias("is_open"),
        F.when(is_open, F.col("internal_amount")).otherwise(F.col("settled_amount")).cast(MONEY_SUM).alias("amount"),
        F.unix_date(F.when(is_open, F.col("booked_on")).otherwise(F.col("settled_on"))).alias("day"),
    )
    # Numbering and joining read the sides more than once.
    sides = sides.checkpoint()
    shared = sides.groupBy("reference").agg(F.min("is_open").alias("least"), F.max("is_open").alias("most")).where("least <> most")
    by_reference = sides.join(shared, "reference", "left_semi").groupBy("reference").applyInPandas(_nearest, _PAIRS)
    by_amount = _by_amount(sides.join(shared, "reference", "left_anti").drop("reference"))
    pairs = by_reference.withColumn("reason", F.lit("REFERENCE")).union(by_amount.withColumn("reason", F.lit("AMOUNT")))
    money = sides.where("NOT is_open").select("txn_id", F.col("amount").cast("decimal(18,2)").alias("settled_amount"), F.col("day").alias("settled"))
    booked = sides.where("is_open").select(F.col("txn_id").alias("booked_txn_id"), F.col("amount").alias("internal_amount"), F.col("day").alias("booked"))
    return pairs.join(money, "txn_id").join(booked, "booked_txn_id").select(
        "txn_id", "booked_txn_id", "reason", (F.col("settled") - F.col("booked")).alias("gap_days"), "settled_amount", "internal_amount"
    )
