"""Settlement lag, duplicate causes, suggested matches, rejects behind breaks, and the trial balance."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.rows import feed, leg, ledger
from tieout.operators import contracts
from tieout.operators.ledger import account_balances, trial_balance
from tieout.plans import warehouse


def _clean(spark, legs, records):
    return contracts.clean_ledger(ledger(spark, legs)), contracts.clean_feed(feed(spark, records))


def _rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_lag_adds_up_to_the_headline(spark, tables):
    for scale in ("sf0.001", "odd"):
        lag = warehouse.settlement_lag(spark, tables(scale)).groupBy().sum("transactions", "amount").first()
        headline = warehouse.headline(spark, tables(scale)).first()
        assert tuple(lag) == (headline["matched_count"], headline["reconciled_amount"])


def _all_pairs(rows):
    """Suggestions found by comparing every unknown id with every open one."""
    unknown = [r for r in rows if r["status"] == "EXCESS_CREDIT" and r["settled_count"]]
    booked = [r for r in rows if r["status"] == "STUCK_UNSETTLED"]
    key = lambda r: r["txn_id"].strip(" ").lower()
    shared = {key(r) for r in unknown} & {key(r) for r in booked}
    found = []
    for u in unknown:
        if key(u) in shared:
            reason, fits = "REFERENCE", [b for b in booked if key(b) == key(u)]
        else:
            reason, fits = "AMOUNT", [
                b
                for b in booked
                if key(b) not in shared
                and b["internal_amount"] == u["settled_amount"]
                and 0 <= (u["settled_on"] - b["booked_on"]).days <= 5
            ]
        if fits:
            best = min(fits, key=lambda b: (-b["booked_on"].toordinal(), b["txn_id"]))
            found.append((u["txn_id"], best["txn_id"], reason, len(fits), u["settled_amount"], best["internal_amount"]))
    return sorted(found)


def test_trial_balance_carries_balances_over_quiet_months(spark):
    month = lambda n: dt.date(2026, n, 1)
    legs = [
        leg("T1", "debit", 10.0, account="cash", entry_date=dt.date(2026, 1, 31)),
        leg("T2", "credit", 4.0, account="rent", entry_date=dt.date(2026, 3, 2)),
        leg("T3", "credit", 12.5, account="cash", entry_date=dt.date(2026, 5, 5)),
    ]
    legs, _ = _clean(spark, legs, [])
    zero = D("0.00")
    assert _rows(trial_balance(legs)) == [
        ("cash", month(1), zero, D("10.00"), zero, D("10.00")),
        ("cash", month(3), D("10.00"), zero, zero, D("10.00")),
        ("cash", month(5), D("10.00"), zero, D("12.50"), D("-2.50")),
        ("rent", month(3), zero, zero, D("4.00"), D("-4.00")),
        ("rent", month(5), D("-4.00"), zero, zero, D("-4.00")),
    ]


def test_last_month_closes_at_the_account_balances(spark, tables):
    legs = warehouse._legs(spark, tables("odd"))
    rows = trial_balance(legs).collect()
    last = max(row["month"] for row in rows)
    closing = {row["account"]: row["closing"] for row in rows if row["month"] == last}
    assert closing == {row[0]: row[1] for row in account_balances(legs).collect()}
