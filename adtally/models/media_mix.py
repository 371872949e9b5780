"""A media mix model of each campaign's daily revenue::

    revenue = scale * (baseline + (1 - baseline) * (effective_spend / usual_spend) ** saturation)

``baseline`` is the organic share of a typical day's revenue. Baseline, saturation and the adstock
retention behind effective spend are fitted per channel; scale is fitted per campaign. The response
curve therefore models higher spend on existing campaigns, not the launch of new ones. A grid search
scores all candidate curves from single-pass aggregates and selects the best for each channel.
Each campaign's daily series is packed into one row, so it is shuffled once regardless of grid size.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.literals import constant_array
from adtally.functions.numeric import or_zero, ratio, to_dollars
from adtally.operators.joins import join_null_safe
from adtally.sources.schemas import MARKET_KEYS
from adtally.sources.scratch import materialize
from adtally.timeline.daily import SERIES_COLUMNS, campaign_series, with_effective_spend

# Parameter grid for the response curves. Retention is the share of spend's effect carried over to
# the next day (adstock); saturation is the exponent on effective spend, so 1 means no saturation.
RETENTIONS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95)
SATURATIONS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BASELINES = tuple(step / 20 for step in range(21))


def _array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _training_slice(array_col: str) -> Column:
    """Slice a daily array to the training period, its first ``learning_days`` elements."""
    return F.slice(array_col, 1, "learning_days")


def _with_normalized_spend(series: DataFrame) -> DataFrame:
    """Add ``pressure``: effective spend divided by the campaign's mean daily spend."""
    normalized_spend = F.transform(
        "effective_spend", lambda spend: or_zero(ratio(spend, "usual_spend"))
    )
    return with_effective_spend(series).withColumn("pressure", normalized_spend)


def _regression_sums(
    series: DataFrame, retentions: Sequence[float], saturations: Sequence[float]
) -> DataFrame:
    """Return sums over revenue ``y`` and response ``x`` per campaign, retention and saturation."""

    @F.arrow_udf("array<struct<saturation: double, x: double, xx: double, xy: double>>")
    def compute_moments(spend_arrays: pa.Array, revenue_arrays: pa.Array) -> pa.Array:
        lengths = spend_arrays.value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        normalized_spend = spend_arrays.flatten().to_numpy()
        y = revenue_arrays.flatten().to_numpy()
        sums = np.empty((4, len(offsets), len(saturations)))
        for index, saturation in enumerate(saturations):
            x = normalized_spend**saturation
            sums[0, :, index] = saturation
            sums[1:, :, index] = [
                np.add.reduceat(terms, offsets) for terms in (x, x * x, x * y)
            ]
        structs = pa.StructArray.from_arrays(
            sums.reshape(4, -1), ["saturation", "x", "xx", "xy"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(offsets) + 1) * len(saturations), structs
        )

    candidates = (
        series.filter("learning_days > 0")
        .withColumns({name: _training_slice(name) for name in SERIES_COLUMNS})
        .withColumns(
            {"n": F.col("learning_days"), "y": _array_sum("revenue_cents", "bigint")}
        )
        .withColumn("retention", F.explode(constant_array(retentions, "double")))
    )
    return _with_normalized_spend(candidates).select(
        "channel",
        "retention",
        "n",
        "y",
        F.inline(compute_moments("pressure", "revenue_cents")),
    )


def _fit_channel_curves(
    regression_sums: DataFrame, baselines: Sequence[float]
) -> DataFrame:
    """Fit each channel's curve by least squares, assuming a campaign's variance equals its mean.

    Each campaign's optimal scale has a closed form, and the explained sum of squares is additive
    across campaigns. Ties are broken in favour of the curve that attributes the least to ads.
    """

    def build_score_sql(baseline: float) -> str:
        organic, paid = f"{baseline}D", f"{1 - baseline}D"
        dot_product = f"{organic} * y + {paid} * xy"
        squared_norm = f"{organic} * {organic} * n + 2 * {organic} * {paid} * x + {paid} * {paid} * xx"
        explained_ss = (
            f"sum(try_divide(pow({dot_product}, 2) * n, ({squared_norm}) * y))"
        )
        return f"struct(round({explained_ss}) AS fit, {organic} AS baseline)"

    best_fit = F.expr(
        f"greatest(NULL, {', '.join(map(build_score_sql, baselines))}) AS best"
    )
    curve = F.struct("retention", "saturation", "best.baseline")
    return (
        regression_sums.groupBy("channel", "retention", "saturation")
        .agg(best_fit)
        .groupBy("channel")
        .agg(
            F.max_by(curve, F.struct("best", "saturation", -F.col("retention"))).alias(
                "curve"
            )
        )
        .select("channel", "curve.*")
    )


def _evaluate_campaigns(series: DataFrame) -> DataFrame:
    """Compute each campaign's ad contribution and holdout errors using its channel's curve."""
    baseline = F.col("baseline")
    mean_revenue = F.col("level")
    mean_response = F.col("usual_shape")
    paid_response = F.transform(
        "pressure", lambda spend: (1 - baseline) * F.pow(spend, "saturation")
    )
    training_means = {
        mean_col: ratio(_array_sum(_training_slice(array_col)), "learning_days")
        for mean_col, array_col in (
            ("level", "revenue_cents"),
            ("usual_shape", "shape"),
        )
    }
    holdout_days = F.filter(
        F.arrays_zip("revenue_cents", "shape"),
        lambda _, index: (index >= F.col("learning_days")) & (mean_response != 0),
    )
    model_errors = F.transform(
        "tested_days",
        lambda day: F.abs(
            ratio(mean_revenue * day.shape, mean_response) - day.revenue_cents
        ),
    )
    naive_errors = F.transform(
        "tested_days", lambda day: F.abs(mean_revenue - day.revenue_cents)
    )
    total_revenue = _array_sum("revenue_cents", "bigint")
    return (
        _with_normalized_spend(series)
        .withColumn("paid", paid_response)
        .withColumn("shape", F.transform("paid", lambda paid: baseline + paid))
        .withColumns(training_means)
        .withColumn("tested_days", holdout_days)
        .select(
            *MARKET_KEYS,
            "retention",
            "saturation",
            "baseline",
            _array_sum("spend_cents", "bigint").alias("spent"),
            total_revenue.alias("earned"),
            or_zero(
                total_revenue * ratio(_array_sum("paid"), _array_sum("shape"))
            ).alias("credited"),
            _array_sum("tested_days.revenue_cents", "bigint").alias("tested"),
            _array_sum(model_errors).alias("missed"),
            _array_sum(naive_errors).alias("missed_by_level"),
        )
    )


def media_mix_model(
    master: DataFrame,
    daily_totals: DataFrame,
    holdout_start: date,
    retentions: Sequence[float] = RETENTIONS,
    saturations: Sequence[float] = SATURATIONS,
    baselines: Sequence[float] = BASELINES,
) -> DataFrame:
    """Fit a response curve per channel and report it by region. Null keys form their own group.

    ``contribution`` is the incremental revenue from ads above the baseline, and
    ``contribution_share`` is its share of the region's total revenue. ``marginal_roas`` is the
    return on one extra dollar if the market's spend were raised uniformly: budget should move
    towards the highest value. Curves are trained on days before ``holdout_start``.
    ``holdout_error`` is the weighted absolute percentage error (WAPE) of campaign revenue over the
    holdout period, as a fraction. ``no_spend_error`` is the same metric for a naive model that
    ignores spend and predicts each campaign's training mean. Scans the daily data twice.
    """
    campaigns = materialize(master.select("campaign_id", *MARKET_KEYS))
    campaign_stats = {
        "usual_spend": ratio(_array_sum("spend_cents", "bigint"), F.size("date")) / 100,
        "learning_days": F.size(F.filter("date", lambda day: day < holdout_start)),
    }
    series = materialize(
        campaign_series(daily_totals)
        .join(campaigns, "campaign_id")
        .withColumns(campaign_stats)
    )
    curves = materialize(
        _fit_channel_curves(
            _regression_sums(series, retentions, saturations), baselines
        )
    )
    series_with_curves = join_null_safe(series, curves, ["channel"])
    contribution_cents = F.sum("credited")
    regional_revenue = F.sum(F.sum("earned")).over(Window.partitionBy("region"))
    return (
        _evaluate_campaigns(series_with_curves)
        .groupBy(*MARKET_KEYS, "retention", "saturation", "baseline")
        .agg(
            F.count("*").alias("campaigns"),
            to_dollars(F.sum("spent")).alias("spend"),
            to_dollars(F.sum("earned")).alias("revenue"),
            (contribution_cents / 100).alias("contribution"),
            ratio(contribution_cents, regional_revenue).alias("contribution_share"),
            (F.col("saturation") * ratio(contribution_cents, F.sum("spent"))).alias(
                "marginal_roas"
            ),
            ratio(F.sum("missed"), F.sum("tested")).alias("holdout_error"),
            ratio(F.sum("missed_by_level"), F.sum("tested")).alias("no_spend_error"),
        )
    )
