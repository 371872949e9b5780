"""Tests for the rounding, division and formatting column functions."""

from decimal import Decimal
from math import copysign

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.functions import numeric, text
from tests.support.compare import collect_column, collect_rows


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_round_float_matches_numpy_for_every_thousandth(spark):
    rounded_df = spark.range(-5000, 5000).select(
        numeric.round_float("id / 1000", 2).alias("value")
    )
    assert (
        collect_column(rounded_df, "value")
        == (np.arange(-5000, 5000) / 1000).round(2).tolist()
    )


def test_round_float_does_not_return_negative_zero(spark):
    (value,) = evaluate(spark, numeric.round_float("-0.001D", 2))
    assert copysign(1, value) == 1


@pytest.mark.parametrize(
    ("thousandths", "expected"),
    [(125, 0.13), (545, 0.55), (575, 0.58), (1015, 1.02), (-5, -0.01)],
)
def test_exact_ratios_round_half_away_from_zero(spark, thousandths, expected):
    quotient = numeric.exact_ratio(F.lit(thousandths), F.lit(1000))
    assert evaluate(spark, numeric.round_exact(quotient, 2)) == (expected,)


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(1), F.lit(0)
    assert evaluate(
        spark, numeric.ratio(one, zero), numeric.exact_ratio(one, zero)
    ) == (None, None)


def test_cents_round_trip_exactly_across_full_amount_range(spark):
    cents_df = spark.range(-999_999_999_999, 1_000_000_000_000, 9_999_991)
    amounts_df = cents_df.select(
        "id", numeric.to_dollars("id").cast(numeric.MONEY).alias("amount")
    )
    assert (
        collect_rows(amounts_df.filter(numeric.to_cents("amount") != F.col("id"))) == []
    )


@pytest.mark.parametrize(
    ("amount", "expected"),
    [
        ("1234.50", "$1,234"),
        ("1235.50", "$1,236"),
        ("-1000", "$-1,000"),
        ("-0.20", "$0"),
    ],
)
def test_format_dollars_groups_thousands_and_rounds_half_to_even(
    spark, amount, expected
):
    assert evaluate(spark, text.format_dollars(F.lit(Decimal(amount)))) == (expected,)


def test_normalize_id_only_uppercases_ascii_and_trims_spaces(spark):
    assert evaluate(spark, text.normalize_id(F.lit(" café a\t "))) == ("CAFé A\t",)
