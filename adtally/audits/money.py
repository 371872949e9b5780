"""Reconcile raw spend and revenue, and detect unmatched or out-of-flight amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numeric import (
    or_zero,
    ratio,
    sum_where,
    sums,
    to_cents,
    to_dollars,
)
from adtally.functions.text import normalize_id
from adtally.operators.cleaning import ad_drop_reason, clean_campaigns, is_funded
from adtally.operators.master import valid_campaign_kpis
from adtally.operators.rollup import lifetime_totals
from adtally.sources.scratch import materialize

_COUNT_COLUMNS = ("impressions", "clicks", "conversions")


def union_feed_amounts(ads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union both feeds, adding ``source_name`` and each row's spend or revenue as ``cents``.

    Null amounts count as zero. Columns missing from one feed are filled with nulls.
    """

    def with_source_and_cents(
        feed: DataFrame, source_name: str, amount_column: str
    ) -> DataFrame:
        return feed.withColumns(
            {
                "source_name": F.lit(source_name),
                "cents": or_zero(to_cents(amount_column)),
            }
        )

    return with_source_and_cents(ads, "ads", "spend_usd").unionByName(
        with_source_and_cents(conversions, "conversions", "revenue_usd"),
        allowMissingColumns=True,
    )


def money_reconciliation(
    campaigns: DataFrame, ads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Reconcile raw row counts and amounts by outcome: the drop reason, or ``published``.

    The same aggregates determine which campaigns enter the master, so each feed is scanned once.
    """
    facts = union_feed_amounts(
        ads.withColumn("drop_reason", ad_drop_reason()), conversions
    )
    is_valid = F.isnull("drop_reason")
    fact_totals = materialize(
        facts.groupBy("campaign_id", "source_name", "drop_reason").agg(
            F.count("*").alias("row_count"),
            F.sum("cents").alias("raw_cents"),
            sum_where(is_valid & (F.col("cents") > 0), "cents").alias("clean_cents"),
            *(sum_where(is_valid, name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    activity = fact_totals.withColumns(
        {
            "spend_cents": F.expr("if(source_name = 'ads', clean_cents, 0)"),
            "revenue_cents": F.expr("if(source_name = 'ads', 0, clean_cents)"),
        }
    )
    master = valid_campaign_kpis(clean_campaigns(campaigns), lifetime_totals(activity))
    campaign_status = (
        campaigns.groupBy("campaign_id")
        .agg(F.count_if(is_funded()).alias("funded_rows"))
        .join(
            master.select("campaign_id", F.lit(True).alias("published")),
            "campaign_id",
            "left",
        )
    )
    campaign_outcome = (
        F.when(F.isnull("campaign_id"), "missing_id")
        .when(F.isnull("funded_rows"), "unknown_campaign")
        .when(F.col("funded_rows") == 0, "no_budget")
        .when(F.isnull("published"), "quarantined")
        .otherwise("published")
    )
    return (
        fact_totals.join(campaign_status, "campaign_id", "left")
        .groupBy(
            "source_name", F.coalesce("drop_reason", campaign_outcome).alias("fate")
        )
        .agg(
            *sums("row_count"),
            to_dollars(F.sum("raw_cents")).alias("raw_usd"),
            to_dollars(F.sum("clean_cents")).alias("clean_usd"),
        )
    )


def unmatched_facts(
    campaigns: DataFrame, ads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Aggregate raw amounts for unknown campaign ids and suggest a match by normalized id."""
    is_ad = F.col("source_name") == "ads"
    fact_totals = (
        union_feed_amounts(ads, conversions)
        .filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.count_if(is_ad).alias("ad_rows"),
            F.count_if(~is_ad).alias("conversion_rows"),
            to_dollars(sum_where(is_ad, "cents")).alias("spend"),
            to_dollars(sum_where(~is_ad, "cents")).alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    suggestions = campaigns.groupBy(normalize_id("campaign_id").alias("loose_id")).agg(
        F.min("campaign_id").alias("suggested_id")
    )
    # Avoid an anti join: Spark would push it below the aggregate and shuffle the raw rows.
    known_ids = campaigns.groupBy("campaign_id").agg(F.lit(True).alias("listed"))
    return (
        fact_totals.join(known_ids, "campaign_id", "left")
        .filter("listed IS NULL")
        .withColumn("loose_id", normalize_id("campaign_id"))
        .join(suggestions, "loose_id", "left")
        .drop("listed", "loose_id")
    )


def out_of_flight_spend(master: DataFrame, daily_ad_totals: DataFrame) -> DataFrame:
    """Return campaigns billed before their start date, or on or after their end date."""
    date = F.col("date")
    timing = F.when(date < F.col("start_date"), "early").when(
        date >= F.col("end_date"), "overdue"
    )

    def timing_aggregates(timing_label: str) -> list[Column]:
        matches_timing = F.col("timing") == timing_label
        return [
            F.count_if(matches_timing).cast("int").alias(f"{timing_label}_days"),
            to_dollars(sum_where(matches_timing, "spend_cents")).alias(
                f"{timing_label}_spend"
            ),
        ]

    outside_share = ratio(F.sum("spend_cents") / 100, F.first("total_spend"))
    return (
        daily_ad_totals.join(master, "campaign_id")
        .withColumn("timing", timing)
        .filter("timing IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            *timing_aggregates("early"),
            *timing_aggregates("overdue"),
            outside_share.alias("outside_share"),
        )
    )
