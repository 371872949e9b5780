"""Rule-based campaign classification: thresholds, flags, tiers and recommended actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.numeric import or_zero

RATE_COLUMNS = ("ctr", "cvr")

_THRESHOLD_COLUMNS = {"ctr_p25", "cvr_p25"}


def rate_thresholds(
    kpis: DataFrame, *groups: str, quantile: float = rules.LOW_RATE_QUANTILE
) -> DataFrame:
    """Compute the exact, interpolated quantiles ``ctr_p25`` and ``cvr_p25``, overall or per group.

    Rates have four decimal places, so they are pre-aggregated into a histogram. The final aggregation
    then reads at most 10,001 rows per valid rate and group, regardless of the number of campaigns.
    """
    histogram = (
        kpis.unpivot(list(groups), list(RATE_COLUMNS), "rate", "value")
        .groupBy(*groups, "rate", "value")
        .count()
    )
    thresholds = (
        F.expr(
            f"percentile(value, {quantile}, count) FILTER (WHERE rate = '{rate}') AS {rate}_p25"
        )
        for rate in RATE_COLUMNS
    )
    return histogram.groupBy(*groups).agg(*thresholds)


def with_thresholds(
    kpis: DataFrame, quantile: float = rules.LOW_RATE_QUANTILE
) -> DataFrame:
    """Eagerly compute the overall ``rate_thresholds`` and add them, unless already present."""
    if _THRESHOLD_COLUMNS <= set(kpis.columns):
        return kpis
    thresholds = rate_thresholds(kpis, quantile=quantile).first().asDict()
    return kpis.withColumns(
        {name: F.lit(value).cast("double") for name, value in thresholds.items()}
    )


def flag_columns(min_roas: float = rules.MIN_ROAS) -> dict[str, Column]:
    """Build the three low-KPI flags. Requires the threshold columns; null rates are never flagged."""
    thresholds = {"ctr": "ctr_p25", "cvr": "cvr_p25", "roas": min_roas}
    return {
        f"flag_low_{kpi}": F.expr(f"({kpi} < {thresholds[kpi]}) IS TRUE")
        for kpi in thresholds
    }


def count_flags(flags: dict[str, Column]) -> Column:
    """Count how many of the ``flag_columns`` are true."""
    first, *rest = (flag.cast("int") for flag in flags.values())
    return sum(rest, first)


def with_flags(
    kpis: DataFrame,
    quantile: float = rules.LOW_RATE_QUANTILE,
    min_roas: float = rules.MIN_ROAS,
) -> DataFrame:
    """Add the three flags and their count, ``underperforming_flags``. Reads ``kpis`` twice."""
    flags = flag_columns(min_roas)
    return (
        with_thresholds(kpis, quantile)
        .withColumns({**flags, "underperforming_flags": count_flags(flags)})
        .drop(*_THRESHOLD_COLUMNS.difference(kpis.columns))
    )


def with_tier(
    kpis: DataFrame, upper_bounds: Sequence[float] = rules.TIER_UPPER_BOUNDS
) -> DataFrame:
    """Add ``performance_tier``. Upper bounds are inclusive, and a null ROAS is treated as zero."""
    roas = or_zero("roas")
    *bounded_tiers, top_tier = rules.TIERS
    cases = (
        F.when(roas <= bound, tier)
        for tier, bound in zip(bounded_tiers, upper_bounds, strict=True)
    )
    return kpis.withColumn("performance_tier", F.coalesce(*cases, F.lit(top_tier)))


def is_underperformer(
    flags: str = "underperforming_flags",
    min_flags: int = rules.MIN_UNDERPERFORMER_FLAGS,
) -> Column:
    """Return whether the flag count is at least ``min_flags``."""
    return F.col(flags) >= min_flags


def recommended_action() -> Column:
    """Map a campaign's flag count to its recommended action."""
    flag_count = F.col("underperforming_flags")
    cases = (
        F.when(flag_count == count, action)
        for count, action in rules.ACTIONS_BY_FLAG_COUNT.items()
    )
    return F.coalesce(*cases, F.lit(rules.DEFAULT_ACTION))


def threshold_summary(kpis: DataFrame) -> DataFrame:
    """Return one row with each rate's threshold, non-null count and number of flagged campaigns."""
    flags = flag_columns()
    return with_thresholds(kpis).agg(
        *(F.max(f"{rate}_p25").alias(f"{rate}_p25") for rate in RATE_COLUMNS),
        *(F.count(rate).alias(f"{rate}_values") for rate in RATE_COLUMNS),
        *(
            F.count_if(flags[f"flag_low_{rate}"]).alias(f"low_{rate}_campaigns")
            for rate in RATE_COLUMNS
        ),
    )
