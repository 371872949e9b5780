"""Number formatting for display and string normalization for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(
    value: Column, places: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a decimal like ``2.66x``: half to even, no thousands separators, null stays null."""
    return F.concat(
        F.lit(prefix), F.bround(value, places).cast("string"), F.lit(suffix)
    )


def format_dollars(amount: Column | str) -> Column:
    """Format as whole dollars like ``$1,234``, rounding half to even, regardless of locale."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))


def sentence(*parts: Column | str) -> Column:
    """Concatenate string literals and columns; null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def normalize_id(identifier: Column | str) -> Column:
    """Trim surrounding spaces from an id and uppercase its ASCII letters."""
    return F.translate(F.trim(identifier), ascii_lowercase, ascii_uppercase)


def normalize_label(label: Column | str) -> Column:
    """Lowercase and trim a label, collapsing each run of spaces and tabs to one space."""
    return F.lower(F.trim(F.regexp_replace(label, "[ \t]+", " ")))
