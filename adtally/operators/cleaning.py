"""Idempotent row-level cleaning of the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.numeric import or_zero, round_float


def is_funded() -> Column:
    """Return whether a campaign has a positive budget, or null if the budget is null."""
    return F.expr("budget_usd > 0")


def daily_ctr() -> Column:
    """Return the rounded click-through rate of an ad row."""
    return round_float(
        "try_divide(clicks, impressions)", rules.KPI_DECIMAL_PLACES["ctr"]
    )


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep funded campaigns and add ``duration_days``, which may be zero or negative."""
    duration = F.datediff("end_date", "start_date")
    return campaigns.filter(is_funded()).withColumn("duration_days", duration)


def clean_ads(ads: DataFrame, max_ctr: float = rules.MAX_DAILY_CTR) -> DataFrame:
    """Add ``ctr`` and keep rows with positive impressions and spend and a CTR up to ``max_ctr``."""
    ads_with_ctr = ads.withColumn("ctr", daily_ctr())
    return ads_with_ctr.filter(
        f"impressions > 0 AND spend_usd > 0 AND ctr <= {max_ctr}"
    )


def ad_drop_reason(max_ctr: float = rules.MAX_DAILY_CTR) -> Column:
    """Return the first ``clean_ads`` rule that a raw ad row fails, or null if the row is valid."""
    return (
        F.when(or_zero("impressions") <= 0, "no_impressions")
        .when(or_zero("spend_usd") <= 0, "no_spend")
        .when(F.isnull("clicks"), "missing_clicks")
        .when(daily_ctr() > max_ctr, "ctr_outlier")
    )


def clean_conversions(conversions: DataFrame) -> DataFrame:
    """Set negative revenue (refunds) and null order values to zero. Null revenue is preserved."""
    return conversions.withColumns(
        {
            "revenue_usd": F.expr("if(revenue_usd < 0, 0, revenue_usd)"),
            "avg_order_value": or_zero("avg_order_value"),
        }
    )


def unambiguous_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep the rows whose ``campaign_id`` is non-null and unique.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    attributes = (name for name in campaigns.columns if name != "campaign_id")
    return (
        campaigns.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("copies"),
            *(F.expr(f"first(`{n}`) AS `{n}`") for n in attributes),
        )
        .filter("copies = 1")
        .drop("copies")
    )
