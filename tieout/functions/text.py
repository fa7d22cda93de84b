"""Text helpers: presence tests, CSV field quoting and entry-id parents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import DEFAULT_CURRENCY


def present(value: Column) -> Column:
    """True when a string is neither NULL nor empty; never NULL itself."""
    return F.coalesce(value != F.lit(""), F.lit(False))


def default_currency(currency: Column) -> Column:
    """NULL or empty currency reads as USD; anything else is kept as is."""
    return F.when(present(currency), currency).otherwise(F.lit(DEFAULT_CURRENCY))


def csv_field(value: Column) -> Column:
    """Render one CSV field.

    A field holding a comma, a double quote, a line break, or a leading or
    trailing space is enclosed in double quotes with inner quotes doubled.
    NULL becomes an empty field.
    """
    needs_quotes = F.regexp(value, F.lit(r"[,\"\r\n]|^ | \z"))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))


def csv_line(*fields: Column) -> Column:
    """Join rendered fields with commas into one CSV line."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def entry_parent(entry_id: Column) -> Column:
    """The transaction an entry id names: the id up to its last '-'."""
    return F.when(
        entry_id.contains("-"),
        F.regexp_extract(entry_id, r"(?s)^(.*)-[^-]*\z", 1),
    ).otherwise(entry_id)


def padded_id(prefix: str, number: Column, width: int = 5) -> Column:
    """``prefix`` then ``number`` zero-padded to at least ``width`` digits, never truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    )
