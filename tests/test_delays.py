"""Percentiles from stored day summaries, against sorting all delays."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from tests.rows import feed, ledger, leg, pair, record
from tieout.operators import contracts, delays, matching

START = dt.date(2026, 1, 30)


def day(n):
    return START + dt.timedelta(days=n)


def summaries(spark, path):
    return spark.read.schema(delays.SUMMARY).parquet(path)


def test_any_period_is_within_the_bound(spark, tmp_path):
    rng = random.Random(3)
    rows = [(day(rng.randint(0, 9)), round(rng.expovariate(0.02), rng.choice([0, 3]))) for _ in range(60_000)]
    path = str(tmp_path / "days")
    delays.store_summaries(spark.createDataFrame(rows, "day date, hours double").repartition(7), path)
    periods = [(day(0), day(9)), (day(2), day(4)), (day(4), day(4)), (day(50), day(60)), (day(5), day(1))]
    found = delays.delay_percentiles(summaries(spark, path), spark.createDataFrame(periods, "period_start date, period_end date")).collect()
    assert {(r[0], r[1]) for r in found} == set(periods[:3])
    for row in found:
        own = sorted(hours for when, hours in rows if row[0] <= when <= row[1])
        assert row["transactions"] == len(own)
        for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert bisect_left(own, row[name]) <= (share + 0.002) * len(own)
            assert bisect_right(own, row[name]) >= (share - 0.002) * len(own)


def test_a_rerun_replaces_its_days_only(spark, tmp_path):
    path = str(tmp_path / "days")
    table = lambda rows: spark.createDataFrame(rows, "day date, hours double")
    delays.store_summaries(table([(day(0), 1.0), (day(1), 2.0), (day(2), 3.0), (day(2), 5.0)]), path)
    delays.store_summaries(table([(day(1), 9.0), (day(2), 7.0)]), path, (day(1), day(1)))
    delays.store_summaries(table([]), path, (day(0), day(0)))
    months = {tuple(r[:4]) for r in delays.delay_percentiles(summaries(spark, path)).collect()}
    assert months == {(day(1).replace(day=1), day(1), 1, 9.0), (dt.date(2026, 2, 1), dt.date(2026, 2, 28), 2, 3.0)}


def test_delay_runs_from_the_first_debit_leg(spark):
    at = lambda hour: dt.datetime(2026, 1, 5, hour)
    legs = [leg("A", "credit", 5.0, posted_at=at(1)), leg("A", "debit", 5.0, posted_at=at(3)), *pair("B", 1.0), *pair("C", 2.0, posted_at=at(9))]
    records = [record("A", "5", received_at=at(7)), record("A", "5", status="pending", received_at=at(4)), record("B", "9"), record("C", "2", received_at=at(8))]
    outcomes = matching.posted_and_received(contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records)))
    assert sorted(map(tuple, delays.settlement_delays(outcomes).collect())) == [(dt.date(2026, 1, 5), -1.0), (dt.date(2026, 1, 5), 4.0)]
