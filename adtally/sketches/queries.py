"""Entry points that run each approximate query on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.sketches import estimates
from adtally.sources.scratch import create_scratch_folder
from adtally.sources.versioned import publish_snapshot
from adtally.warehouse import Warehouse


def approx_ad_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click-through rate and cost per thousand impressions percentiles per channel."""
    warehouse = Warehouse(spark, data_dir)
    campaigns = warehouse.unambiguous_campaigns()
    return estimates.approx_ad_rate_quantiles(campaigns, warehouse.clean_ads())


def approx_active_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active campaigns per period, saving daily sketches to ``output_dir`` or scratch."""
    daily_sketches = estimates.daily_campaign_sketches(
        Warehouse(spark, data_dir).clean_ads()
    )
    stored_sketches = publish_snapshot(
        daily_sketches, output_dir or create_scratch_folder(spark, "daily-reach")
    )
    return estimates.approx_active_campaigns(stored_sketches)


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the campaigns that account for at least 1% of the raw ad feed."""
    return estimates.approx_heavy_campaigns(
        Warehouse(spark, data_dir).table("ad_performance")
    )
