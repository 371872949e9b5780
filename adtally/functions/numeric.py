"""Deterministic arithmetic whose results do not depend on partitioning.

Money and rounded rates are summed as scaled integers, which is exact and cheaper than summing
high-precision decimals. A zero or null divisor returns null, with ANSI mode on or off.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions import formulas

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` given a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace null with 0 in the value's own type."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide amounts or counts as decimals, so that rounding ties are represented exactly."""
    return F.try_divide(
        as_column(numerator).cast(MONEY_TOTAL), as_column(denominator).cast(MONEY_TOTAL)
    )


def round_float(expression: str, places: int) -> Column:
    """Round a column name or SQL expression using ``formulas.rounded``."""
    return F.expr(formulas.rounded(expression, places))


def round_exact(value: Column | str, places: int = 0) -> Column:
    """Round a decimal half away from zero: to a bigint for 0 places, otherwise to a double."""
    return F.round(value, places).cast("double" if places else "bigint")


def to_cents(amount: str) -> Column:
    """Convert a column name or SQL expression from dollars to integer cents."""
    return F.expr(formulas.cents(amount))


def to_dollars(cents: Column | str) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (as_column(cents) * Decimal("0.01")).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Sum dollar amounts exactly, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum over the rows that match the condition, returning 0 if none match."""
    return or_zero(F.sum(F.when(condition, as_column(value))))


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a non-null value between two bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
