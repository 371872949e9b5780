"""Approximate aggregations over the full ad feed using fixed-size sketches.

Each scan task aggregates its rows into a sketch, and only sketches are shuffled.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import month_start, week_start
from adtally.functions.numeric import ratio, sums
from adtally.operators.joins import join_lookup_table

PERCENTILES = (25, 50, 75, 95, 99)

# KLL quantile sketch: a rank error of 0.036% at 99% confidence, in about 200 kB.
_KLL_K = 8192

# HyperLogLog with 2**14 registers: a standard error of 0.8%, in at most 16 kB.
_HLL_LG_CONFIG_K = 14

# Frequent items sketch: the count error is at most 0.02% of the total row count.
_MAX_TRACKED_IDS = 10_000

# Pre-merge sketches into this many shards so no task receives one from every scan task.
_MERGE_SHARDS = 256


def _shard_id() -> Column:
    return F.spark_partition_id() % _MERGE_SHARDS


def approx_ad_rate_quantiles(
    campaigns: DataFrame, clean_ads: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate row-level ``ctr`` and ``cpm`` percentiles per channel, within 0.1% rank error.

    ``campaigns`` must be unique by ``campaign_id``. Unmatched ad rows are dropped.
    """
    metrics = {"ctr": F.col("ctr"), "cpm": ratio("spend_usd", "impressions") * 1000}
    ranks = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    merged_sketch = F.call_function(
        "kll_merge_agg_double", F.col("sketch"), F.lit(_KLL_K)
    )
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_double(merged_sketch, ranks)
    )
    sketches = (
        F.kll_sketch_agg_double(value, _KLL_K).alias(name)
        for name, value in metrics.items()
    )
    return (
        join_lookup_table(
            clean_ads,
            campaigns.select("campaign_id", "channel"),
            "campaign_id",
            "inner",
        )
        .withColumn("shard", _shard_id())
        .groupBy("channel", "shard")
        .agg(F.count("*").alias("ad_rows"), *sketches)
        .unpivot(["channel", "ad_rows"], list(metrics), "metric", "sketch")
        .groupBy("channel", "metric")
        .agg(*sums("ad_rows"), estimates.alias("estimates"))
        .select("*", F.explode("estimates").alias("percentile_no", "estimate"))
        .select("channel", "metric", "percentile_no", "ad_rows", "estimate")
    )


def daily_campaign_sketches(clean_ads: DataFrame) -> DataFrame:
    """Return the ad row count and a mergeable HyperLogLog sketch of campaign IDs for each day."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("campaign_id"), _HLL_LG_CONFIG_K)
    return (
        clean_ads.filter("campaign_id IS NOT NULL AND date IS NOT NULL")
        .groupBy("date")
        .agg(F.count("*").alias("ad_rows"), sketch.alias("campaigns"))
    )


def approx_active_campaigns(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and total active campaigns from ``daily_campaign_sketches``."""
    grains = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
        "all": F.lit(None).cast("date"),
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("campaigns"))
    return (
        daily_sketches.withColumns(grains)
        .unpivot(["ad_rows", "campaigns"], list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*sums("ad_rows"), estimate.alias("active_campaigns"))
    )


def approx_heavy_campaigns(
    ads: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: campaign IDs with at least ``min_share`` of the raw ad rows.

    IDs with a share below ``min_share - tolerance`` are never returned.
    """
    cutoff = min_share - tolerance / 2
    max_tracked = F.lit(_MAX_TRACKED_IDS)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("campaign_id"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    # k is large enough to include every ID whose share can reach the lower bound.
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(ceil(1 / (min_share - tolerance)))
    )
    return (
        ads.filter("campaign_id IS NOT NULL")
        .select("campaign_id", _shard_id().alias("shard"))
        .groupBy("shard")
        .agg(F.count("*").alias("total_rows"), sketch.alias("sketch"))
        # Group by a constant so empty input yields no groups; merging zero sketches would fail.
        .groupBy(F.lit("feed"))
        .agg(*sums("total_rows"), top_k.alias("leaders"))
        .select(
            F.inline("leaders").alias("campaign_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * cutoff)
    )
