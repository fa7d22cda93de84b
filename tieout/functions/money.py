"""Exact-cent money expressions.

Ledger amounts land as doubles and feed amounts as text. Both become
``decimal(18,2)`` before any sum, so totals never depend on partition order.
Rounding is half away from zero. A double is read as its shortest decimal
text, which is what Spark's double-to-decimal cast does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import AMOUNT_LIMIT, MONEY

# Characters trimmed from both ends of a delivered amount.
AMOUNT_PADDING = " \t\r\n"
# A usable delivered amount: an optional '+', leading zeros, at most 16 further
# integer digits, and an optional point with digits. A '-' never passes.
POSITIVE_AMOUNT_TEXT = r"^\+?0*[0-9]{1,16}(\.[0-9]+)?\z"


def ledger_amount_ok(amount: Column) -> Column:
    """True when a double amount is finite, above 0 and below 10^16."""
    return (
        amount.isNotNull()
        & ~F.isnan(amount)
        & (amount > F.lit(0.0))
        & (amount < F.lit(float(AMOUNT_LIMIT)))
    )


def ledger_cents(amount: Column) -> Column:
    """Round a valid double amount to cents, halves away from zero."""
    return amount.try_cast(MONEY)


def trimmed_amount(amount: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(amount, F.lit(AMOUNT_PADDING))


def feed_amount_ok(amount: Column) -> Column:
    """True when amount text is a plain decimal number above 0 and below 10^16.

    The number must have the shape above and at least one non-zero digit.
    Both tests read the text itself, so neither a long fraction nor leading
    zeros can change the outcome.
    """
    text = trimmed_amount(amount)
    return F.coalesce(
        F.regexp(text, F.lit(POSITIVE_AMOUNT_TEXT)) & F.regexp(text, F.lit("[1-9]")),
        F.lit(False),
    )


def feed_cents(amount: Column) -> Column:
    """Round valid amount text to cents, halves away from zero."""
    return trimmed_amount(amount).try_cast(MONEY)


def money(value) -> Column:
    """A decimal literal; float literals would turn comparisons into doubles."""
    return F.lit(Decimal(str(value)))
