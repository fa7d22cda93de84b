"""Match ledger and feed by transaction id and classify every id.

The full outer join of the two roll-ups is planned as one aggregate over the
union of valid legs and valid records, grouped by ``txn_id``. That is a
single shuffle with map-side partial aggregation on both inputs, and no
sort-merge join. A hot transaction id is combined inside each map task
before anything moves.

The per-id aggregate (``transaction_state``) holds only sums, counts, a
maximum and minimums, so it can be kept running as rows arrive. The
incremental and streaming jobs rely on that.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import utc_day
from tieout.functions.money import money
from tieout.operators.ledger import credit_amount, debit_amount, zero
from tieout.schemas import (
    AMOUNT_MISMATCH,
    DEBIT,
    DUPLICATE,
    EXCESS_CREDIT,
    MATCHED,
    MONEY,
    MONEY_SUM,
    OUTCOME_COLUMNS,
    SETTLED,
    STUCK_UNSETTLED,
    TOLERANCE,
)


def check_tolerance(tolerance) -> Decimal:
    """A tolerance must be a non-negative amount with at most two decimals."""
    value = Decimal(str(tolerance))
    if not value.is_finite() or value < 0 or value != value.quantize(Decimal("0.01")):
        raise ValueError(f"tolerance must be a non-negative amount with at most two decimals, got {tolerance!r}")
    return value.quantize(Decimal("0.01"))


def feed_rollup(records: DataFrame) -> DataFrame:
    """Settled count and largest settled amount per transaction id.

    Ids whose records are all pending keep a row with count 0 and a NULL
    amount.
    """
    is_settled = F.col("status") == SETTLED
    return records.groupBy("txn_id").agg(
        F.count_if(is_settled).cast("bigint").alias("settled_count"),
        F.max(F.when(is_settled, F.col("amount"))).alias("settled_amount"),
    )


def _leg_facts(legs: DataFrame, *more: Column) -> DataFrame:
    return legs.select(
        "txn_id",
        F.lit(1).alias("leg"),
        debit_amount().alias("debit"),
        credit_amount().alias("credit"),
        F.lit(0).alias("record"),
        F.lit(0).alias("settled"),
        F.lit(None).cast(MONEY).alias("settled_value"),
        F.col("entry_date").alias("entry_date"),
        F.lit(None).cast("date").alias("value_date"),
        *more,
    )


def _record_facts(records: DataFrame, *more: Column) -> DataFrame:
    is_settled = F.col("status") == SETTLED
    return records.select(
        "txn_id",
        F.lit(0).alias("leg"),
        F.lit(None).cast(MONEY).alias("debit"),
        F.lit(None).cast(MONEY).alias("credit"),
        F.lit(1).alias("record"),
        F.when(is_settled, F.lit(1)).otherwise(F.lit(0)).alias("settled"),
        F.when(is_settled, F.col("amount")).alias("settled_value"),
        F.lit(None).cast("date").alias("entry_date"),
        F.col("value_date").alias("value_date"),
        *more,
    )


def _state_aggregates() -> list[Column]:
    return [
        F.sum("leg").cast("bigint").alias("leg_count"),
        F.sum("debit").cast(MONEY_SUM).alias("debits"),
        F.sum("credit").cast(MONEY_SUM).alias("credits"),
        F.sum("record").cast("bigint").alias("record_count"),
        F.sum("settled").cast("bigint").alias("settled_count"),
        F.max("settled_value").alias("settled_amount"),
        F.min("entry_date").alias("first_entry_date"),
        F.min("value_date").alias("first_value_date"),
    ]


def transaction_facts(legs: DataFrame, records: DataFrame) -> DataFrame:
    """One narrow row per clean leg or record, ready to aggregate by txn_id."""
    return _leg_facts(legs).unionByName(_record_facts(records))


def transaction_state(legs: DataFrame, records: DataFrame, with_dates: bool = True) -> DataFrame:
    """Per transaction id: leg count, debits, credits, records, settled count and maximum, first dates.

    ``with_dates=False`` leaves out the first dates, for callers that keep
    the state between runs and never need them.
    """
    aggregates = _state_aggregates()
    if not with_dates:
        aggregates = aggregates[:-2]
    return transaction_facts(legs, records).groupBy("txn_id").agg(*aggregates)


def account_rows(legs: DataFrame) -> DataFrame:
    """Valid legs cut to one row per (txn_id, account): leg count, debits, credits, first entry date."""
    return legs.groupBy("txn_id", "account").agg(
        F.count(F.lit(1)).cast("bigint").alias("leg_count"),
        F.sum(debit_amount()).cast(MONEY_SUM).alias("debits"),
        F.sum(credit_amount()).cast(MONEY_SUM).alias("credits"),
        F.min("entry_date").alias("first_entry_date"),
    )


def matched_view(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The joined roll-ups: internal amount, settled count and settled amount per id."""
    return state.select(
        *keep,
        "txn_id",
        F.when(F.col("leg_count") > 0, F.coalesce(F.col("debits"), zero())).cast(MONEY_SUM).alias("internal_amount"),
        F.coalesce(F.col("settled_count"), F.lit(0)).cast("bigint").alias("settled_count"),
        F.col("settled_amount").cast(MONEY).alias("settled_amount"),
    )


def outer_match(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Every id seen on either side, with both roll-ups side by side."""
    return matched_view(transaction_state(legs, records))


def classify(joined: DataFrame, tolerance=TOLERANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each joined id one status and the money at risk.

    Rules are tried in order and the first that holds wins: no ledger side,
    nothing settled, settled more than once, amounts apart by more than the
    tolerance, otherwise matched.
    """
    tol = money(check_tolerance(tolerance))
    internal = F.col("internal_amount")
    settled = F.col("settled_amount")
    count = F.col("settled_count")
    gap = F.abs(settled - internal)
    status = (
        F.when(internal.isNull(), F.lit(EXCESS_CREDIT))
        .when(count == 0, F.lit(STUCK_UNSETTLED))
        .when(count > 1, F.lit(DUPLICATE))
        .when(gap > tol, F.lit(AMOUNT_MISMATCH))
        .when(gap.isNotNull(), F.lit(MATCHED))
        .otherwise(F.raise_error(F.concat(F.lit("an amount is too large to reconcile, transaction "), "txn_id")).cast("string"))
    )
    at_risk = (
        F.when(internal.isNull(), F.coalesce(settled, zero()))
        .when(count == 0, internal)
        .when(count > 1, settled * (count - 1))
        .when(gap > tol, gap)
        .otherwise(zero())
    )
    return joined.select(
        *keep,
        "txn_id",
        status.alias("status"),
        internal.cast(MONEY_SUM).alias("internal_amount"),
        settled.cast(MONEY).alias("settled_amount"),
        count.cast("bigint").alias("settled_count"),
        at_risk.cast(MONEY_SUM).alias("break_amount"),
    )


def outcomes_from_state(state: DataFrame, tolerance=TOLERANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes of every id with at least one valid leg or record; ``keep`` columns lead."""
    return classify(matched_view(state, keep), tolerance, keep)


def reconcile(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """One outcome per transaction id seen among clean legs or clean records."""
    return outcomes_from_state(transaction_state(legs, records), tolerance)


def dated_outcomes(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Outcomes led by ``outcome_date``: the id's earliest valid entry_date, else its earliest value_date.

    Dates only label the result; they never split the match.
    """
    state = transaction_state(legs, records)
    dated = state.withColumn("outcome_date", F.coalesce(F.col("first_entry_date"), F.col("first_value_date")))
    return outcomes_from_state(dated, tolerance, keep=("outcome_date",))


def booked_and_settled(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Outcomes led by ``booked_on`` and ``settled_on``.

    An id is booked on the earliest date of its debit legs, or of all its legs if none is a debit, and
    settled on the earliest date of its settled records. Pending records have no say.
    """
    debit_date = F.when(F.col("side") == DEBIT, F.col("entry_date")).alias("debit_date")
    settled_date = F.when(F.col("status") == SETTLED, F.col("value_date")).alias("settled_date")
    facts = _leg_facts(legs, debit_date).unionByName(_record_facts(records, settled_date), allowMissingColumns=True)
    state = facts.groupBy("txn_id").agg(
        *_state_aggregates(),
        F.coalesce(F.min("debit_date"), F.min("entry_date")).alias("booked_on"),
        F.min("settled_date").alias("settled_on"),
    )
    return outcomes_from_state(state, tolerance, keep=("booked_on", "settled_on"))


def posted_and_received(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Outcomes led by ``posted_at`` and ``received_at``.

    The first is the earliest arrival of an id's debit legs, or of all its legs if none is a debit; the second
    that of its settled records.
    """
    posted, received = F.col("posted_at").alias("leg_posted"), F.when(F.col("status") == SETTLED, F.col("received_at")).alias("money_received")
    debit_posted = F.when(F.col("side") == DEBIT, F.col("posted_at")).alias("debit_posted")
    facts = _leg_facts(legs, posted, debit_posted).unionByName(_record_facts(records, received), allowMissingColumns=True)
    state = facts.groupBy("txn_id").agg(
        *_state_aggregates(),
        F.coalesce(F.min("debit_posted"), F.min("leg_posted")).alias("posted_at"),
        F.min("money_received").alias("received_at"),
    )
    return outcomes_from_state(state, tolerance, keep=("posted_at", "received_at"))


def daily_outcomes(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Each id's outcome at the end of every UTC ``day`` on which a leg or record arrived for it.

    Arrivals are summed per id and day first; running totals over an id's days then give its state.
    """
    facts = _leg_facts(legs, utc_day(F.col("posted_at")).alias("day")).unionByName(
        _record_facts(records, utc_day(F.col("received_at")).alias("day"))
    )
    so_far = Window.partitionBy("txn_id").orderBy("day")
    state = facts.groupBy("txn_id", "day").agg(*_state_aggregates()).select(
        "txn_id",
        "day",
        *[F.sum(name).over(so_far).alias(name) for name in ("leg_count", "debits", "credits", "settled_count")],
        F.max("settled_amount").over(so_far).alias("settled_amount"),
    )
    return outcomes_from_state(state, tolerance, keep=("day",))


def reconcile_at_tolerance(legs: DataFrame, records: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Outcomes under a chosen tolerance, which is repeated on every row."""
    tol = check_tolerance(tolerance)
    return reconcile(legs, records, tol).withColumn("tolerance_used", money(tol).cast(MONEY))


def matched_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes that reconcile cleanly."""
    return outcomes.filter(F.col("status") == MATCHED).select(*OUTCOME_COLUMNS)


def break_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes that do not reconcile."""
    return outcomes.filter(F.col("status") != MATCHED).select(*OUTCOME_COLUMNS)
