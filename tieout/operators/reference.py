"""DuckDB SQL stating what the queries return, used to test the Spark jobs.

Each query's SQL is a body in ``<package>/sql/<query>.sql``, beside the code
of that query (``operators``, ``plans`` or ``sources``), over common table
expressions kept in ``operators/sql``. Queries over the landing tables
(``ledger_entries``, ``settlement_feed``, ``break_types``) share one chain.
Posting queries over ``orders`` use a chain in which the posted legs and the
injected records take the place of the clean ledger and feed.
"""

from __future__ import annotations

from importlib import resources

# (name, file) of the common table expressions, in dependency order.
LANDING_CHAIN = (
    ("ledger_checks", "ledger_checks"),
    ("legs", "clean_legs"),
    ("feed_checks", "feed_checks"),
    ("recs", "clean_records"),
    ("totals", "totals"),
)
POSTING_CHAIN = (
    ("events", "events"),
    ("legs", "synth_legs"),
    ("recs", "synth_records"),
)
POSTING_QUERIES = ("posted_legs", "injected_feed")

LANDING_QUERIES = (
    "ledger_rejects",
    "feed_rejects",
    "ledger_reject_counts",
    "feed_reject_counts",
    "feed_quality_by_file",
    "ledger_amount_cents",
    "feed_amount_cents",
    "ledger_ingest",
    "feed_ingest",
    "account_balances",
    "global_balance",
    "short_transactions",
    "unbalanced_transactions",
    "transaction_violations",
    "transactions",
    "foreign_legs",
    "integrity_gate",
    "ledger_csv_export",
    "feed_csv_export",
)


SQL_PACKAGES = ("tieout.operators", "tieout.plans", "tieout.sources")


def _read(name: str) -> str:
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(query: str) -> str:
    """Complete DuckDB SQL for ``query`` over views named after the tables."""
    chain = POSTING_CHAIN if query in POSTING_QUERIES else LANDING_CHAIN
    ctes = ",\n".join(f"{alias} AS (\n{_read(file).strip()}\n)" for alias, file in chain)
    return f"WITH {ctes}\n{_read(query).strip()}\n"


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {q: reference_sql(q) for q in LANDING_QUERIES + POSTING_QUERIES}
