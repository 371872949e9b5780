"""Estimate ROAS per audience segment from campaigns that target multiple segments.

Uses expectation-maximisation (EM). The E-step splits each campaign's revenue across its segments in
proportion to share * rate. The M-step sets each rate to attributed revenue / allocated spend.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.literals import constant_array
from adtally.functions.numeric import or_zero, ratio, sums
from adtally.sources.scratch import materialize


def _iterate_with_rate_vector(
    shares: DataFrame, segments: list[str], iterations: int
) -> DataFrame:
    """Run EM for few segments, inlining the rates so each iteration shuffles only partial sums."""
    segment_names = constant_array(segments, "string")
    segment_index = (
        (F.array_position(segment_names, F.col("segment")) - 1)
        .cast("int")
        .alias("slot")
    )
    # collect_list is bounded: at most one entry per segment, and the caller caps the segment count.
    campaign_mixes = materialize(
        shares.groupBy("campaign_id", "revenue").agg(
            F.collect_list(F.struct(segment_index, "share", "allocated_spend")).alias(
                "parts"
            )
        )
    )
    revenue_per_weight = "try_divide(revenue, aggregate(parts, 0D, (t, p) -> t + p.share * rates[p.slot]))"
    attributed_revenue = F.expr(
        "coalesce(sum(per_weight * share * rates[slot]), 0) AS attributed_revenue"
    )

    def run_iteration(rates: list[float]) -> DataFrame:
        return (
            campaign_mixes.withColumn("rates", constant_array(rates, "double"))
            .selectExpr("rates", "parts", f"{revenue_per_weight} AS per_weight")
            .selectExpr("rates", "per_weight", "inline(parts)")
            .groupBy("slot")
            .agg(*sums("allocated_spend"), attributed_revenue)
        )

    totals = run_iteration([1.0] * len(segments))
    for _ in range(iterations - 1):
        totals = run_iteration(
            [revenue / spend for _, spend, revenue in sorted(totals.collect())]
        )
    return totals.select(
        F.get(segment_names, "slot").alias("segment"), *totals.columns[1:]
    )


def _iterate_with_rate_table(shares: DataFrame, iterations: int) -> DataFrame:
    """Run EM for any number of segments, joining a materialized rate table on each iteration."""
    totals = shares.groupBy("segment").agg(*sums("allocated_spend"))
    totals = totals.withColumn("attributed_revenue", F.col("allocated_spend"))
    weight = F.col("share") * F.col("rate")
    attributed_revenue = or_zero(
        F.sum(F.col("revenue") * F.try_divide(weight, "all_weight"))
    )
    rate = ratio("attributed_revenue", "allocated_spend").alias("rate")
    for _ in range(iterations):
        shares_with_rates = shares.join(totals.select("segment", rate), "segment")
        campaign_weights = shares_with_rates.groupBy("campaign_id").agg(
            F.sum(weight).alias("all_weight")
        )
        totals = materialize(
            shares_with_rates.join(campaign_weights, "campaign_id")
            .groupBy("segment")
            .agg(
                *sums("allocated_spend"), attributed_revenue.alias("attributed_revenue")
            )
        )
    return totals


def segment_attribution(
    segment_shares: DataFrame, iterations: int = 20, max_vector_length: int = 2000
) -> DataFrame:
    """Return attributed revenue and ROAS per segment, running EM from equal initial rates.

    Expects the output of ``breakdowns.segment_shares``. Rates are inlined as an array literal for
    up to ``max_vector_length`` segments and joined as a table otherwise; the result is the same.
    """
    shares = materialize(
        segment_shares.select(
            "campaign_id",
            "segment",
            "share",
            (F.col("share") * F.col("total_spend")).alias("allocated_spend"),
            F.col("total_revenue").cast("double").alias("revenue"),
        )
    )
    segment_rows = (
        shares.select("segment").distinct().limit(max_vector_length + 1).collect()
    )
    if 0 < len(segment_rows) <= max_vector_length:
        totals = _iterate_with_rate_vector(
            shares, [row.segment for row in segment_rows], iterations
        )
    else:
        totals = _iterate_with_rate_table(shares, iterations if segment_rows else 0)
    return totals.withColumn(
        "attributed_roas", ratio("attributed_revenue", "allocated_spend")
    )
