"""Outcomes over time and the daily movement of breaks."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.rows import feed, leg, ledger, pair, record
from tieout.operators import contracts, history, matching
from tieout.plans import warehouse
from tieout.schemas import OUTCOME_COLUMNS


def _at(day, hour=12):
    return dt.datetime(2026, 1, day, hour)


def _day(n):
    return dt.date(2026, 1, n)


def _small(spark):
    legs = ledger(spark, pair("T", 10.0, posted_at=_at(1)))
    records = feed(
        spark,
        [
            record("T", "8.00", status="pending", received_at=_at(2)),
            record("T", "8.00", received_at=_at(3, 1)),
            record("T", "8.00", received_at=_at(5, 1)),
            record("T", "9.00", received_at=_at(5, 23)),
        ],
    )
    return matching.daily_outcomes(contracts.clean_ledger(legs), contracts.clean_feed(records))


def test_history_keeps_the_state_at_each_days_end(spark):
    rows = history.outcome_history(_small(spark)).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["status"], r["break_amount"]) for r in rows] == [
        (_day(1), _day(2), "STUCK_UNSETTLED", D("10.00")),
        (_day(3), _day(4), "AMOUNT_MISMATCH", D("2.00")),
        (_day(5), None, "DUPLICATE", D("18.00")),
    ]


def test_rollforward_moves_a_break_between_types(spark):
    rows = {(r["day"], r["break_type"]): tuple(r)[2:] for r in history.break_rollforward(_small(spark)).collect()}
    assert len(rows) == 16
    zero = D("0.00")
    assert rows[_day(2), "STUCK_UNSETTLED"] == (1, 0, 0, 1, D("10.00"), zero, zero, zero, D("10.00"))
    assert rows[_day(3), "STUCK_UNSETTLED"] == (1, 0, 1, 0, D("10.00"), zero, D("10.00"), zero, zero)
    assert rows[_day(3), "AMOUNT_MISMATCH"] == (0, 1, 0, 1, zero, D("2.00"), zero, zero, D("2.00"))


def test_history_reproduces_any_days_reconciliation(spark, tables):
    for scale in ("sf0.001", "odd"):
        legs, records = warehouse._legs(spark, tables(scale)), warehouse._records(spark, tables(scale))
        runs = history.outcome_history(matching.daily_outcomes(legs, records)).cache()
        for day in (dt.date(2026, 8, 15), dt.date(2030, 1, 1)):
            end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
            then = matching.reconcile(legs.where(F.col("posted_at") < end), records.where(F.col("received_at") < end))
            stood = runs.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
            assert set(stood.select(*OUTCOME_COLUMNS).collect()) == set(then.select(*OUTCOME_COLUMNS).collect())
            assert stood.count() == then.count() > 0


def test_last_closings_equal_the_break_summary(spark, tables):
    rows = warehouse.break_rollforward(spark, tables("odd")).collect()
    last = max(r["day"] for r in rows)
    closing = {r["break_type"]: (r["closing_count"], r["closing_amount"]) for r in rows if r["day"] == last}
    summary = {r["break_type"]: (r["count"], r["amount"]) for r in warehouse.break_summary(spark, tables("odd")).collect()}
    assert closing == {name: summary[name] for name in closing}


def test_rises_equal_trying_every_date(spark):
    rng = random.Random(8)
    legs, records, bookings = [], [], {}
    for i in range(300):
        day, account = rng.randint(1, 28), rng.choice(["busy", "busy", "calm", "even"])
        broken = rng.random() < (0.7 if account == "busy" and day > 17 else 0.1) if account != "even" else False
        legs.append(leg(f"T{i}", "debit", 5.0, account=account, entry_date=dt.date(2026, 1, day)))
        records += [] if broken else [record(f"T{i}", "5.00")]
        bookings.setdefault(account, []).append((day, broken))
    legs, records = contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records))
    found = {r["account"]: r for r in history.break_rate_rises(matching.booked_and_settled(legs, records), legs).collect()}
    term = lambda b, n: b * math.log(b / n) if b else 0.0
    for account, own in bookings.items():
        best = None
        for date in sorted({day for day, _ in own}):
            before, after = [b for day, b in own if day < date], [b for day, b in own if day >= date]
            if before and sum(after) / len(after) > sum(before) / len(before):
                score = term(sum(before), len(before)) + term(sum(after), len(after)) - term(sum(before + after), len(own))
                if best is None or score > best[0] + 1e-12:
                    best = (score, date)
        assert (best is None) == (account not in found)
        if best:
            assert found[account]["rise_date"].day == best[1] and abs(found[account]["score"] - best[0]) < 1e-9
    assert found["busy"]["sudden"] and found["busy"]["rise_date"].day in (17, 18, 19) and "even" not in found
