"""Elasticity of daily revenue with respect to daily spend, fitted from single-pass aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numeric import ratio, sums


def spend_elasticity(master: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Estimate the percent change in daily revenue for a 1% increase in daily spend, per channel.

    Regresses log revenue on log spend with campaign fixed effects, so the slope is the pooled
    within-campaign covariance divided by the pooled within-campaign variance. The elasticity is
    null if daily spend is constant within every campaign.
    """
    x = F.log("spend_cents")
    y = F.log("revenue_cents")
    spend_varies = F.min("spend_cents") < F.max("spend_cents")
    return (
        daily_totals.filter("spend_cents > 0 AND revenue_cents > 0")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("campaign_days"),
            F.when(spend_varies, F.regr_sxy(y, x)).alias("sxy"),
            F.when(spend_varies, F.regr_sxx(y, x)).alias("sxx"),
        )
        .join(master.select("campaign_id", "channel"), "campaign_id")
        .groupBy("channel")
        .agg(
            F.count("*").alias("campaigns"),
            *sums("campaign_days"),
            ratio(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
