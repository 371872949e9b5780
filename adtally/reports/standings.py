"""Campaign rankings and peer comparisons: overall, by channel and by market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.numeric import MONEY_TOTAL, ratio
from adtally.operators.classification import (
    count_flags,
    flag_columns,
    is_underperformer,
    rate_thresholds,
)
from adtally.operators.joins import join_null_safe
from adtally.operators.ordering import running_totals, ntile_from_position
from adtally.sources.schemas import MARKET_KEYS


def roas_quartiles(master: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Compute each campaign's ROAS row number, rank and quartile without a single-task sort."""
    numbered = running_totals(
        master.select("campaign_id", "roas"),
        order=[F.desc("roas"), "campaign_id"],
        amounts={"roas_position": F.lit(1)},
    )
    ranks = numbered.groupBy("roas").agg(F.min("roas_position").alias("roas_rank"))
    quartile = ntile_from_position(
        F.col("roas_position"), F.col("roas_position_overall"), num_tiles
    )
    return join_null_safe(numbered, ranks, ["roas"]).select(
        "campaign_id",
        "roas",
        "roas_position",
        "roas_rank",
        quartile.alias("roas_quartile"),
    )


def revenue_concentration(master: DataFrame) -> DataFrame:
    """Compute the Pareto curve: cumulative revenue and spend shares, by descending revenue."""
    cumulative = running_totals(
        master.select("campaign_id", "total_spend", "total_revenue"),
        order=[F.desc("total_revenue"), "campaign_id"],
        amounts={
            "revenue_position": F.lit(1),
            "earned": F.col("total_revenue"),
            "spent": F.col("total_spend"),
        },
    )
    return cumulative.select(
        "campaign_id",
        "revenue_position",
        "total_revenue",
        F.col("earned").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        ratio("earned", "earned_overall").alias("revenue_share"),
        ratio("spent", "spent_overall").alias("spend_share"),
    )


def channel_peer_flags(master: DataFrame) -> DataFrame:
    """Flag each campaign against its own channel's quartiles. Scans ``master`` twice."""
    with_peer_thresholds = join_null_safe(
        master, rate_thresholds(master, "channel"), ["channel"]
    )
    flagged = with_peer_thresholds.select(
        "campaign_id",
        "channel",
        F.col("ctr_p25").alias("peer_ctr_p25"),
        F.col("cvr_p25").alias("peer_cvr_p25"),
        count_flags(flag_columns()).alias("peer_flags"),
        "underperforming_flags",
    )
    status_changed = is_underperformer("peer_flags") != is_underperformer()
    return flagged.withColumn("verdict_changed", status_changed)


def top_campaigns_per_market(
    master: DataFrame, top_n: int = rules.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top campaigns by ROAS per region and channel, with the market's overall ROAS.

    Spark limits each task to ``top_n`` rows per market before the shuffle, so large markets do
    not cause skew. Scans ``master`` twice.
    """
    market_window = Window.partitionBy(MARKET_KEYS).orderBy(
        F.desc("roas"), "campaign_id"
    )
    position = F.row_number().over(market_window).alias("market_position")
    ranked = master.select(*MARKET_KEYS, position, "campaign_id", "total_spend", "roas")
    top_ranked = ranked.filter(F.col("market_position") <= top_n)
    market_roas = ratio(F.sum("total_revenue"), F.sum("total_spend"))
    return join_null_safe(
        top_ranked,
        master.groupBy(MARKET_KEYS).agg(market_roas.alias("market_roas")),
        MARKET_KEYS,
    )
