"""SQL expression strings for the two rounding rules applied to doubles.

Steps shared by every job are written as SQL expressions: parsing a string takes one JVM call,
whereas the equivalent ``Column`` arithmetic takes dozens, a noticeable overhead for small jobs.
"""


def rounded(expression: str, places: int) -> str:
    """Round a double as NumPy does: scale, round half to even, scale back.

    Spark's ``round`` and ``bround`` operate on a double's decimal representation and differ from
    NumPy near ties. Adding zero normalizes negative zero.
    """
    return f"(rint(({expression}) * 1e{places}) / 1e{places} + 0)"


def scaled_integer(expression: str, places: int) -> str:
    """Convert a number of at most 15 digits, ``places`` of them decimals, to a scaled bigint."""
    return f"bigint(rint(({expression}) * 1e{places}))"


def cents(amount: str) -> str:
    """Convert dollars to integer cents."""
    return scaled_integer(amount, 2)
