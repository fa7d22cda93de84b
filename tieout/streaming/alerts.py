"""Alerts for booked transactions whose money is overdue, while legs and records stream in.

Both tables arrive in one landing folder in their joint order, because an alert must not run ahead of the other table's rows. A
transaction waits from its first debit leg on. When the newest arrival of either table has passed a wait's deadline, everything that
could have settled it has been read, so each micro-batch decides on the deadlines between the last newest arrival and its own.

State holds each id's debits and settlements of the last weeks, summed by arrival time, and nothing older than any open or future wait can
need. It lies in two folders used in turn: a micro-batch reads the one before and replaces the other, so running one again after
a stop gives the same alerts in the same place. No rows enter Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tieout.operators import contracts
from tieout.schemas import DEBIT, LEDGER_ENTRIES, MONEY_SUM, SETTLED, SETTLEMENT_FEED
from tieout.streaming.jobs import StreamSettings, read_landing, start_query

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

ARRIVALS = T.StructType(
    [T.StructField("arrived_at", T.TimestampType()), T.StructField("leg", LEDGER_ENTRIES), T.StructField("record", SETTLEMENT_FEED)]
)
# One row per id and arrival time; ``booked`` is null where no debit leg arrived.
EVENTS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("at", T.LongType()),
        T.StructField("booked", MONEY_SUM),
        T.StructField("settled", T.BooleanType()),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("waiting_since", T.TimestampType()),
        T.StructField("due_at", T.TimestampType()),
        T.StructField("unsettled_amount", MONEY_SUM),
    ]
)


def joint_arrivals(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw legs and records in one table, each with the time at which it arrived."""
    legs = ledger.select(F.col("posted_at").alias("arrived_at"), F.struct(*LEDGER_ENTRIES.fieldNames()).alias("leg"))
    records = feed.select(F.col("received_at").alias("arrived_at"), F.struct(*SETTLEMENT_FEED.fieldNames()).alias("record"))
    return legs.unionByName(records, allowMissingColumns=True)


def _events(arrivals: DataFrame) -> DataFrame:
    """Valid debit legs and settled records."""
    legs = contracts.clean_ledger(arrivals.where("leg IS NOT NULL").select("leg.*")).where(F.col("side") == DEBIT)
    records = contracts.clean_feed(arrivals.where("record IS NOT NULL").select("record.*")).where(F.col("status") == SETTLED)
    return legs.select(
        "txn_id", F.unix_micros("posted_at").alias("at"), F.col("amount").cast(MONEY_SUM).alias("booked"), F.lit(False).alias("settled")
    ).union(records.select("txn_id", F.unix_micros("received_at"), F.lit(None).cast(MONEY_SUM), F.lit(True)))


def waits(events: DataFrame, deadline_days: int, memory_days: int) -> DataFrame:
    """Every wait that starts in ``events``: txn_id, start and due (in microseconds), amount, and whether money came in time.

    A debit starts a wait if the id had none for ``memory_days``. Money received that long before the start still settles it.
    """
    deadline, memory = deadline_days * MICROS_PER_DAY, memory_days * MICROS_PER_DAY
    by_time = Window.partitionBy("txn_id").orderBy("at")
    is_debit = F.col("booked").isNotNull()
    return events.select(
        "txn_id",
        F.col("at").alias("start"),
        (F.col("at") + deadline).alias("due"),
        is_debit.alias("is_debit"),
        F.max(F.when(is_debit, F.col("at"))).over(by_time.rangeBetween(-memory, -1)).alias("debit_before"),
        F.sum("booked").over(by_time.rangeBetween(0, deadline)).cast(MONEY_SUM).alias("amount"),
        F.max("settled").over(by_time.rangeBetween(-memory, deadline)).alias("in_time"),
    ).where("is_debit AND debit_before IS NULL")


def start_overdue_alerts(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    settings: StreamSettings = StreamSettings(),
    deadline_days: int = 7,
    memory_days: int = 60,
) -> StreamingQuery:
    """Write an alert to ``alerts`` for each wait that passes its deadline without settled money, once and for good.

    ``landing`` holds files of ``joint_arrivals`` in order of arrival. How they are split into micro-batches changes no alert.
    """
    keep = (deadline_days + memory_days) * MICROS_PER_DAY

    def record(batch: DataFrame, epoch: int) -> None:
        session, before = batch.sparkSession, f"{out_dir}/state/{(epoch - 1) % 2}"
        events, last = _events(batch), None
        if epoch:
            last = session.read.schema("newest bigint").parquet(f"{before}/clock").first()["newest"]
            events = events.union(session.read.schema(EVENTS).parquet(f"{before}/events").select(*EVENTS.fieldNames()))
        newest = batch.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        newest = max((time for time in (last, newest) if time is not None), default=None)
        # Dealt by id once, for the sums, the waits and the new state.
        known = events.repartition("txn_id").groupBy("txn_id", "at").agg(F.sum("booked").cast(MONEY_SUM).alias("booked"), F.max("settled").alias("settled"))
        known.persist()
        due = F.col("due") < F.lit(newest).cast("bigint")
        if last is not None:
            due &= F.col("due") >= last
        overdue = waits(known, deadline_days, memory_days).where(due & ~F.col("in_time"))
        alerts = overdue.select(
            "txn_id", F.timestamp_micros("start").alias("waiting_since"), F.timestamp_micros("due").alias("due_at"), F.col("amount").alias("unsettled_amount")
        )
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/epoch={epoch}")
        now = f"{out_dir}/state/{epoch % 2}"
        known.where(F.col("at") >= F.lit(newest).cast("bigint") - keep).write.mode("overwrite").parquet(f"{now}/events")
        known.unpersist()
        session.range(1).select(F.lit(newest).cast("bigint").alias("newest")).write.mode("overwrite").parquet(f"{now}/clock")

    return start_query(read_landing(spark, landing, ARRIVALS, settings), record, f"{out_dir}/_checkpoint", settings)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").select(*ALERTS.fieldNames())
