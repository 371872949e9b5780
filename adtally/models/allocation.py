"""Allocate each region's spend to maximise revenue under diminishing returns.

With revenue growing as the square root of spend, marginal returns are equal when every campaign's
spend is multiplied by ``level * roas**2``, clamped to the allowed shift. A region's total spend is
piecewise linear in its level, with a breakpoint wherever a campaign reaches a bound. A single sweep
over the breakpoints therefore finds the exact level that preserves the total, without iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numeric import clamp, ratio
from adtally.operators.joins import join_null_safe
from adtally.operators.ordering import running_totals


def _allocation_weight() -> Column:
    return ratio("total_revenue", "total_spend") ** 2


def _balancing_levels(campaigns: DataFrame, max_shift: float) -> DataFrame:
    """Find the ``level`` for each region at which spend increases and decreases net to zero."""
    spend = F.col("total_spend").cast("double")
    weight = _allocation_weight()

    def build_breakpoint(bound: float, sign: int) -> Column:
        return F.struct(
            (bound / weight).alias("level"),
            (spend * -sign * bound).alias("held_step"),
            (spend * sign * weight).alias("slope_step"),
        )

    breakpoints = campaigns.select(
        "region",
        "campaign_id",
        (spend * max_shift / 2).alias("half_headroom"),
        F.inline(
            F.array(
                build_breakpoint(1 + max_shift, 1), build_breakpoint(1 - max_shift, -1)
            )
        ),
    )
    # Sweep down from the highest level, where every campaign is at its upper bound. In this order
    # the terms that have cancelled out are the small ones, so their rounding errors are negligible.
    cumulative_totals = running_totals(
        breakpoints,
        order=[F.desc("level"), "campaign_id"],
        amounts={
            "held": F.col("held_step"),
            "slope": F.col("slope_step"),
            "headroom": F.col("half_headroom"),
        },
        groups=["region"],
    )
    surplus = F.expr("headroom_overall + held + slope * level")
    point = F.struct("level", surplus.alias("surplus"))
    return (
        cumulative_totals.groupBy("region")
        .agg(
            F.max(F.when(surplus < 0, point)).alias("below"),
            F.min(F.when(surplus >= 0, point)).alias("above"),
        )
        .selectExpr(
            "region",
            "(below.level * above.surplus - above.level * below.surplus)"
            " / (above.surplus - below.surplus) AS level",
        )
    )


def budget_optimizer(master: DataFrame, max_shift: float = 0.2) -> DataFrame:
    """Compute the optimal ``new_spend`` for each campaign with revenue. Reads ``master`` twice.

    Each campaign's spend changes by at most the fraction ``max_shift``, and each region's total
    spend is preserved.
    """
    if not 0 < max_shift < 1:
        raise ValueError("max_shift must lie strictly between 0 and 1")
    campaigns = master.filter("total_revenue > 0")
    multiplier = clamp(
        F.col("level") * _allocation_weight(), 1 - max_shift, 1 + max_shift
    )
    return join_null_safe(
        campaigns, _balancing_levels(campaigns, max_shift), ["region"]
    ).select(
        "campaign_id",
        "region",
        "total_spend",
        (F.col("total_spend") * multiplier).alias("new_spend"),
        (F.col("total_revenue") * F.sqrt(multiplier)).alias("projected_revenue"),
    )
