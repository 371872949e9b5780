"""Percentile bootstrap confidence intervals for each channel's mean ROAS.

Resampling a channel's campaigns is equivalent to drawing a count for each distinct ROAS value, so
the cost scales with the number of distinct two-decimal values rather than the number of campaigns.
Each channel's histogram is sharded. Using a shared seed, every shard computes the same allocation
of each resample's draws across shards, then samples its own allocation. Combined, the shards
produce an exact multinomial resample.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numeric import ratio, sums, to_cents

# Minimum sample size. Below this, a bootstrap interval is too unreliable to report.
MIN_CAMPAIGNS = 30

_NUM_SHARDS = 4

# Draw resamples in batches to bound memory usage per task.
_RESAMPLES_PER_BATCH = 100


def _resampled_sums(histogram: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return the partial sum of ROAS, in cents, for each channel, shard and resample."""
    channel_window = Window.partitionBy("channel")
    shard_sizes = [
        F.sum(F.when(F.col("shard") == shard, F.col("count")).otherwise(0)).over(
            channel_window
        )
        for shard in range(_NUM_SHARDS)
    ]
    sharded = histogram.withColumn("shard", F.pmod("cents", _NUM_SHARDS)).withColumns(
        {
            "shard_sizes": F.array(shard_sizes),
            "seed": F.shiftrightunsigned(F.xxhash64("channel", F.lit(seed)), 1),
        }
    )

    def resample_shard(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("cents")
        (shard,) = bins.slice(0, 1).to_pylist()
        cents = bins["cents"].to_numpy()
        counts = bins["count"].to_numpy()
        sizes = np.array(shard["shard_sizes"])
        shared_rng = np.random.default_rng(shard["seed"])
        draws = shared_rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[
            :, shard["shard"]
        ]
        shard_rng = shared_rng.spawn(len(sizes))[shard["shard"]]
        batch_sums = [
            shard_rng.multinomial(batch, counts / counts.sum()) @ cents
            for batch in np.array_split(draws, 1 + resamples // _RESAMPLES_PER_BATCH)
        ]
        return pa.table(
            {
                "channel": [shard["channel"]],
                "campaigns": [counts.sum()],
                "observed": [counts @ cents],
                "sums": [np.concatenate(batch_sums)],
            }
        )

    shard_sums = sharded.groupBy("channel", "shard").applyInArrow(
        resample_shard,
        "channel string, campaigns bigint, observed bigint, sums array<bigint>",
    )
    return shard_sums.select("*", F.posexplode("sums").alias("resample", "drawn"))


def channel_roas_interval(
    master: DataFrame, confidence: float = 0.95, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return each channel's mean ROAS and confidence interval. Deterministic for a given seed."""
    histogram = (
        master.dropna(subset=["channel", "roas"])
        .groupBy("channel", to_cents("roas").alias("cents"))
        .count()
    )
    campaign_count = F.col("campaigns")
    tail_probability = (1 - confidence) / 2
    bounds = F.percentile(
        ratio("drawn", campaign_count * 100), [tail_probability, 1 - tail_probability]
    )
    reliable_bounds = F.when(campaign_count >= MIN_CAMPAIGNS, bounds)
    return (
        _resampled_sums(histogram, resamples, seed)
        .groupBy("channel", "resample")
        .agg(*sums("campaigns", "observed", "drawn"))
        .groupBy(
            "channel",
            "campaigns",
            ratio("observed", campaign_count * 100).alias("avg_roas"),
        )
        .agg(
            reliable_bounds[0].alias("roas_low"), reliable_bounds[1].alias("roas_high")
        )
    )
