"""K-means clustering of campaigns on standardised CTR, CVR, CPC and ROAS.

Results are independent of partitioning and row order. Initial centroids are sampled using hashes of
campaign ids, and the rounded KPIs are summed as scaled integers, so every sum is exact.
"""

import json
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.formulas import scaled_integer
from adtally.rules import KPI_DECIMAL_PLACES

FEATURES = ("ctr", "cvr", "cpc", "roas")

Centroid = tuple[float, ...]

_FEATURE_EXPRESSIONS = [
    scaled_integer(name, KPI_DECIMAL_PLACES[name]) for name in FEATURES
]

# K-means has converged when at most this fraction of campaigns would be reassigned.
_CONVERGENCE_TOLERANCE = 0.015
_MAX_ITERATIONS = 300


def _feature_scales(campaigns: DataFrame) -> list[float]:
    """Return the inverse standard deviation of each feature, or 0 for a constant feature."""
    moments = (
        f"sum(({feature})::DECIMAL(19) * {factor})"
        for feature in _FEATURE_EXPRESSIONS
        for factor in (1, feature)
    )
    n, *sums = (
        int(value or 0) for value in campaigns.selectExpr("count(*)", *moments).first()
    )
    scaled_variances = (
        n * sum_sq - total**2
        for total, sum_sq in zip(sums[::2], sums[1::2], strict=True)
    )
    return [
        n / sqrt(scaled_variance) if scaled_variance else 0.0
        for scaled_variance in scaled_variances
    ]


def _with_nearest_centroid(
    df: DataFrame, output_col: str, centroids: list[Centroid], scales: list[float]
) -> DataFrame:
    """Add the nearest centroid's 1-based index as ``output_col`` and squared distance as ``gap``."""
    distance_sql = " + ".join(
        f"pow(({feature} - centre[{index}]) * {scale}D, 2)"
        for index, (feature, scale) in enumerate(
            zip(_FEATURE_EXPRESSIONS, scales, strict=True)
        )
    )
    # A single array keeps the centroids out of the generated code, so iterations can reuse that code.
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    distance_array_sql = (
        f"transform({centroids_sql}, centre -> {distance_sql})"
        if centroids
        else "array(1D)"
    )
    with_distances = df.withColumn("gaps", F.expr(distance_array_sql))
    nearest_index = F.expr("int(array_position(gaps, array_min(gaps)))")
    return with_distances.withColumns(
        {"gap": F.array_min("gaps"), output_col: nearest_index}
    )


def _exponential_draw(*salts: int) -> Column:
    """Return a deterministic exponential variate from a salted hash of the campaign id."""
    bits = F.shiftrightunsigned(F.xxhash64("campaign_id", *map(F.lit, salts)), 11)
    return -F.log((bits + 0.5) / 2.0**53)


def _fill_missing_centroids(
    campaigns: DataFrame,
    centroids: list[Centroid],
    scales: list[float],
    num_clusters: int,
    seed: int,
) -> list[Centroid]:
    """Sample missing centroids with k-means++, stopping early if every campaign equals a centroid."""
    while len(centroids) < num_clusters:
        candidates = _with_nearest_centroid(
            campaigns, "nearest", centroids, scales
        ).filter("gap > 0")
        ranked = candidates.orderBy(
            _exponential_draw(seed, len(centroids)) / F.col("gap"), "campaign_id"
        )
        if (sampled_row := ranked.selectExpr(*_FEATURE_EXPRESSIONS).first()) is None:
            break
        centroids = [*centroids, tuple(sampled_row)]
    return centroids


def campaign_clusters(
    master: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each campaign's cluster and its distance from the cluster mean.

    Campaigns with a null in any of the four KPIs are excluded. Each iteration scans ``master`` once
    and collects only one row of sums per cluster to the driver.
    """
    campaigns = master.select("campaign_id", *FEATURES).dropna()
    scales = _feature_scales(campaigns)
    centroids = []
    means = []
    for _ in range(_MAX_ITERATIONS):
        next_centroids = _fill_missing_centroids(
            campaigns, means, scales, num_clusters, seed
        )
        assigned = _with_nearest_centroid(campaigns, "cluster_no", centroids, scales)
        reassigned = _with_nearest_centroid(assigned, "next_no", next_centroids, scales)
        cluster_stats = sorted(
            reassigned.groupBy("next_no")
            .agg(
                F.count("*").alias("size"),
                F.expr("count_if(next_no != cluster_no) AS moved"),
                F.array(
                    *(F.expr(f"sum({feature})") for feature in _FEATURE_EXPRESSIONS)
                ).alias("sums"),
            )
            .collect()
        )
        num_reassigned = sum(row.moved for row in cluster_stats)
        num_campaigns = sum(row.size for row in cluster_stats)
        if (
            next_centroids == means
            and num_reassigned <= _CONVERGENCE_TOLERANCE * num_campaigns
        ):
            distance = F.sqrt(F.element_at("gaps", F.col("cluster_no"))).alias(
                "centre_distance"
            )
            return reassigned.select(*campaigns.columns, "cluster_no", distance)
        centroids = next_centroids
        means = [tuple(total / row.size for total in row.sums) for row in cluster_stats]
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")
