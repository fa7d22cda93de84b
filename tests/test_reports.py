"""Per-account break exposure and break aging, checked on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import feed, ledger, pair, record
from tieout.operators import contracts, matching
from tieout.plans import warehouse
from tieout.schemas import AGING_BUCKETS, AHEAD_OF_AS_OF
from tieout.sources import tables as tables_in


def _inputs(spark, legs, records):
    return contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records))


def _bucket(age: int) -> tuple[int, str]:
    if age < 0:
        return 0, AHEAD_OF_AS_OF
    for position, (name, fewest, most) in enumerate(AGING_BUCKETS, start=1):
        if age >= fewest and (most is None or age <= most):
            return position, name
    raise AssertionError(age)


def _aging_inputs(spark):
    day = dt.date
    stuck = {
        "T-OLD": day(2026, 1, 1),
        "T-MID": day(2026, 3, 15),
        "T-WEEK": day(2026, 4, 3),
        "T-EIGHT": day(2026, 4, 2),
    }
    legs = [row for txn, when in stuck.items() for row in pair(txn, 20.0, entry_date=when)]
    legs += pair("T-LATEST", 30.0, entry_date=day(2026, 4, 10))
    records = [
        record("T-LATEST", "30.00", value_date="2026-04-09"),
        record("T-ONLY", "40.00", value_date="2026-04-05"),
    ]
    legs_df, records_df = _inputs(spark, legs, records)
    dates = dict(stuck, **{"T-ONLY": day(2026, 4, 5)})
    amounts = {txn: Decimal("20.00") for txn in stuck} | {"T-ONLY": Decimal("40.00")}
    kinds = {txn: "STUCK_UNSETTLED" for txn in stuck} | {"T-ONLY": "EXCESS_CREDIT"}
    return matching.dated_outcomes(legs_df, records_df), dates, amounts, kinds


def _brute_force_aging(as_of, dates, amounts, kinds):
    want = {}
    for txn, when in dates.items():
        order, name = _bucket((as_of - when).days)
        count, amount = want.get((order, name, kinds[txn]), (0, Decimal(0)))
        want[(order, name, kinds[txn])] = (count + 1, amount + amounts[txn])
    return want


def _aging_rows(df):
    rows = df.collect()
    return {r["as_of_date"] for r in rows}, {
        (r["bucket_order"], r["age_bucket"], r["break_type"]): (r["break_count"], r["at_risk_amount"]) for r in rows
    }


def test_break_aging_job_counts_to_the_last_arrival(spark, tables):
    legs, records = tables_in.ledger_in(spark, tables("odd")), tables_in.feed_in(spark, tables("odd"))
    last = max(legs.agg({"posted_at": "max"}).first()[0], records.agg({"received_at": "max"}).first()[0]).date()
    assert {row["as_of_date"] for row in warehouse.break_aging(spark, tables("odd")).collect()} == {last}
