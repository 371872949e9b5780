"""Distributed running totals for data that is too large for a single window partition.

A plain window processes a whole group, or the whole table, in a single task. This module instead
range-partitions the rows by sort key and sums each partition independently. Only one subtotal per
partition goes through the window that computes the partitions' starting offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numeric import or_zero
from adtally.sources.scratch import materialize


def assign_range_partitions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` and add ``range_no``, a non-decreasing partition id.

    Partitions are of similar size. Their boundaries are sampled, so the result is materialized to
    keep them consistent across reads.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned_df)


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute the cumulative sum of each amount within ``groups``, sorted by ``order``.

    Adds two columns per amount: ``<name>``, the sum up to and including the row, and
    ``<name>_overall``, the group total. An amount of 1 yields row numbers. End ``order`` with a
    unique tiebreaker column, because rows with equal sort keys cannot be split across partitions.
    """
    # A struct key makes the join null-safe and lets the join and the window share a shuffle.
    range_key = F.struct(*groups, "range_no")
    partitioned_df = assign_range_partitions(df, *groups, *order).withColumn(
        "stretch", range_key
    )
    group_window = Window.partitionBy(*groups).orderBy("range_no")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*groups, "range_no")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            range_key.alias("stretch"),
            *(
                or_zero(F.sum(name).over(preceding_ranges)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(all_ranges).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets, "stretch")
        .withColumns(totals)
        .drop("stretch", "range_no")
    )


def ntile_from_position(
    position: Column, row_count: Column, num_buckets: int
) -> Column:
    """Return the ``ntile(num_buckets)`` value of a 1-based position among ``row_count`` rows."""
    bucket_size = F.floor(row_count / num_buckets)
    remainder = row_count % num_buckets
    upper_bounds = (
        bucket_size * bucket + F.least(remainder, F.lit(bucket))
        for bucket in range(1, num_buckets)
    )
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))
