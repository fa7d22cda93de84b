"""How long settlement takes: one small quantile sketch per day, from which any period is answered.

Sketches of several days merge into one without loss of accuracy, so no delay is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import utc_day
from tieout.schemas import MATCHED

PERCENTILES = (0.5, 0.95, 0.99)
#: With this size a sketch's ranks are within 0.1 percent; it takes some 200 kB a day at most.
SKETCH_SIZE = 8192
SUMMARY = "day date, transactions bigint, sketch binary"


def settlement_delays(outcomes: DataFrame) -> DataFrame:
    """``day`` (UTC) and ``hours`` from posting to arrival of the money, of every matched transaction.

    ``outcomes`` has ``posted_at`` and ``received_at``. Hours are negative where the money came first.
    """
    waited = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return outcomes.where(F.col("status") == MATCHED).select(utc_day(F.col("received_at")).alias("day"), (waited / 3.6e9).alias("hours"))


def store_summaries(delays: DataFrame, path: str, days: tuple[dt.date, dt.date] | None = None) -> None:
    """Store one summary per day under ``path``, replacing all that are there.

    With ``days``, a first and a last one, only delays of those days count and only summaries of those days are
    replaced. A day without delays then gets an empty summary.
    """
    spark, writes = delays.sparkSession, "static" if days is None else "dynamic"
    if days is not None:
        delays = delays.where(F.col("day").between(*map(F.lit, days)))
    summaries = delays.groupBy("day").agg(
        F.count("*").alias("transactions"), F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    if days is not None:
        every = spark.range(1).select(F.explode(F.sequence(*map(F.lit, days))).alias("day"))
        summaries = every.join(summaries, "day", "left").withColumn("transactions", F.coalesce("transactions", F.lit(0)))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", writes).partitionBy("day").parquet(path)


def delay_percentiles(summaries: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Transactions and the hours within which 50, 95 and 99 percent of them were settled, per period.

    ``periods`` (period_start, period_end, both included) may overlap; by default they are the calendar months. Periods without transactions
    have no row.
    """
    summaries = summaries.where("transactions > 0")
    if periods is None:
        dated = summaries.withColumn("period_start", F.trunc("day", "month")).withColumn("period_end", F.last_day("day"))
    else:
        days = F.explode(F.sequence("period_start", "period_end"))
        dated = periods.where("period_start <= period_end").distinct().withColumn("day", days).join(summaries, "day")
    merged = dated.groupBy("period_start", "period_end").agg(
        F.sum("transactions").alias("transactions"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    hours = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(f"p{round(100 * p)}") for p in PERCENTILES]
    return merged.select("period_start", "period_end", "transactions", *hours)
