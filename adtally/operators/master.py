"""Build the campaign master from cleaned campaigns and their lifetime totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.classification import with_flags, with_tier
from adtally.operators.cleaning import unambiguous_campaigns
from adtally.operators.joins import join_lookup_table
from adtally.operators.kpis import with_kpis
from adtally.operators.validation import duplicate_keys, is_out_of_range

QUARANTINE_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "budget_usd",
    "total_spend",
    "ctr",
    "cvr",
)


def enrich_campaigns(campaigns: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join totals to every campaign row, including duplicates. Totals are null without ads."""
    return join_lookup_table(campaigns, totals, "campaign_id")


def campaign_kpis(campaigns: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every campaign row, valid or not, with its totals and KPIs."""
    return with_kpis(enrich_campaigns(campaigns, totals))


def _invalid_rate_reason() -> Column:
    return F.when(is_out_of_range("ctr"), "ctr_out_of_range").when(
        is_out_of_range("cvr"), "cvr_out_of_range"
    )


def with_quarantine_reason(campaigns: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``campaign_kpis`` with each row's first quarantine ``reason``, or null if valid."""
    totals_with_duplicate_counts = totals.join(
        duplicate_keys(campaigns), "campaign_id", "full"
    )
    reason = (
        F.when(F.isnull("campaign_id"), "missing_id")
        .when(F.isnotnull("copies"), "repeated_id")
        .when(F.isnull("total_spend"), "no_clean_ads")
        .otherwise(_invalid_rate_reason())
    )
    return (
        campaign_kpis(campaigns, totals_with_duplicate_counts)
        .withColumn("reason", reason)
        .drop("copies")
    )


def get_quarantined_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that have a quarantine reason, with their diagnostic columns."""
    return checked_df.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS, "reason")


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that have no quarantine reason and can be published."""
    return checked_df.filter("reason IS NULL").drop("reason")


def with_valid_kpis(totals: DataFrame) -> DataFrame:
    """Add the KPIs and filter out rows with an out-of-range CTR or CVR."""
    return with_kpis(totals).filter(_invalid_rate_reason().isNull())


def valid_campaign_kpis(campaigns: DataFrame, totals: DataFrame) -> DataFrame:
    """Return valid campaigns with their KPIs, for callers that do not need the quarantined rows.

    Both sides of the join are already aggregated by campaign, so it needs no further shuffle.
    """
    return with_valid_kpis(unambiguous_campaigns(campaigns).join(totals, "campaign_id"))


def classify_campaigns(kpis: DataFrame) -> DataFrame:
    """Add flags and tier to produce the master. Reads ``kpis`` twice, so materialize it first."""
    return with_tier(with_flags(kpis))
