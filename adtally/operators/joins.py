"""Join helpers shared across the library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import materialize


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a derived lookup table with one row per key.

    The lookup table is materialized first so that the planner knows its actual size. Below the
    session's broadcast threshold, ``df`` is not shuffled. Above it, both join inputs come directly
    from a shuffle, the only plan shape in which adaptive query execution splits skewed partitions.
    """
    return df.join(materialize(lookup_df), on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
