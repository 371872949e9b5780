"""Test distributed running totals against the window functions they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.operators.ordering import (
    running_totals,
    assign_range_partitions,
    ntile_from_position,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def scores(spark):
    """Return skewed data in which most rows have a null team and most have the same score."""
    return spark.range(600).selectExpr(
        "id",
        "if(id % 5 = 0, id % 3, NULL) AS team",
        "if(id % 3 = 0, id % 17, 4) AS score",
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals_match_window_functions(scores, groups):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*groups)
    expected = scores.select(
        "id",
        F.row_number().over(window.orderBy(*order_by)),
        F.sum("score").over(window.orderBy(*order_by)),
        F.sum("score").over(window),
    )
    totals = running_totals(
        scores, order_by, {"place": F.lit(1), "sum": F.col("score")}, groups
    )
    assert_same_rows(
        collect_rows(totals, "id", "place", "sum", "sum_overall"),
        collect_rows(expected),
    )


def test_skewed_group_is_spread_across_range_partitions(scores):
    partition_sizes = (
        assign_range_partitions(scores, "team", "score", "id")
        .groupBy("range_no")
        .count()
    )
    assert max(collect_column(partition_sizes, "count")) < 200


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_position_matches_builtin_ntile(spark, tiles):
    df = spark.range(1, 60).selectExpr(
        "id AS rows", "explode(sequence(1, id)) AS position"
    )
    ntile = F.ntile(tiles).over(Window.partitionBy("rows").orderBy("position"))
    is_match = (
        ntile == ntile_from_position(F.col("position"), F.col("rows"), tiles)
    ).alias("agrees")
    assert all(collect_column(df.select(is_match), "agrees"))
