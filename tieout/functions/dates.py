"""Strict date parsing for delivered text, and days in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, '-', two digits, '-', two digits and nothing else.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar date; NULL otherwise.

    The pattern fixes the shape, and the date cast then rejects days that do
    not exist, such as 2026-02-30.
    """
    return F.when(F.regexp(text, F.lit(ISO_DATE_TEXT)), text.try_cast("date"))


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
