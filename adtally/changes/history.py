"""Campaigns as a slowly changing dimension (SCD Type 2): version history and as-of lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import month_label, month_start
from adtally.functions.numeric import or_zero, sums, to_cents, to_dollars
from adtally.operators.ordering import assign_range_partitions
from adtally.sources import schemas

_RANGE_KEYS = ["campaign_id", "range_no"]


def build_campaign_states(campaigns: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each campaign's ``state`` as of each ``valid_from`` timestamp.

    The state is a struct of the campaign's attributes, or null after a deletion. ``campaigns``
    must have unique ids and provides the initial states, with a null ``valid_from``. Edits with
    the same timestamp are deduplicated by keeping the highest ``edit_id``.
    """
    state = F.struct(*schemas.CAMPAIGN_ATTRIBUTES)
    edited_states = edits.groupBy(
        "campaign_id", F.col("edited_at").alias("valid_from")
    ).agg(F.max_by(F.when(~F.col("is_deleted"), state), "edit_id").alias("state"))
    initial_states = campaigns.select("campaign_id", state.alias("state"))
    return edited_states.unionByName(initial_states, allowMissingColumns=True)


def _latest_value(value: Column | str) -> Column:
    # Wrap the timestamp in a struct so nulls sort first; max_by skips null ordering values.
    return F.max_by(value, F.struct("valid_from"))


def build_campaign_history(states: DataFrame) -> DataFrame:
    """Return one row per campaign version, numbered from 1, with its validity interval.

    No-op edits do not create a version. To handle skew, campaigns with many edits are split into
    range partitions that are processed in parallel and exchange only their boundary values.
    """
    within_range = Window.partitionBy(_RANGE_KEYS).orderBy("valid_from")
    across_ranges = Window.partitionBy("campaign_id").orderBy("range_no")

    events = assign_range_partitions(states, "campaign_id", "valid_from")
    boundary_states = events.groupBy(_RANGE_KEYS).agg(
        F.lag(_latest_value("state")).over(across_ranges).alias("before")
    )
    is_first = F.row_number().over(within_range) == 1
    previous_state = F.when(is_first, F.col("before")).otherwise(
        F.lag("state").over(within_range)
    )
    changes = (
        events.join(boundary_states, _RANGE_KEYS)
        .withColumn("before", previous_state)
        .filter("state IS DISTINCT FROM before")
    )

    preceding_ranges = across_ranges.rowsBetween(Window.unboundedPreceding, -1)
    range_boundaries = changes.groupBy(_RANGE_KEYS).agg(
        or_zero(F.sum(F.count("state")).over(preceding_ranges)).alias(
            "earlier_versions"
        ),
        F.lead(F.min("valid_from")).over(across_ranges).alias("next_change"),
    )
    version_no = F.col("earlier_versions") + F.count("state").over(within_range)
    valid_to = F.coalesce(F.lead("valid_from").over(within_range), "next_change")
    return (
        changes.join(range_boundaries, _RANGE_KEYS)
        .withColumns({"version_no": version_no.cast("int"), "valid_to": valid_to})
        .filter("state IS NOT NULL")
        .select("campaign_id", "state.*", "version_no", "valid_from", "valid_to")
    )


def start_of_day_states(states: DataFrame) -> DataFrame:
    """Reduce ``build_campaign_states`` output to the state in effect at the start of each ``date``.

    Returns at most one row per campaign and calendar day. The initial state has a null date.
    """
    day_before = F.expr("CAST(valid_from - INTERVAL 1 MICROSECOND AS DATE)")
    return states.groupBy("campaign_id", F.date_add(day_before, 1).alias("date")).agg(
        _latest_value("state").alias("state")
    )


def spend_by_channel_as_of(states: DataFrame, clean_ads: DataFrame) -> DataFrame:
    """Aggregate monthly spend by each campaign's channel as of the start of the spend date.

    The as-of join avoids a range join by unioning states with daily spend, ordering by date within
    each campaign and forward-filling the latest state.
    """
    daily_spend = (
        clean_ads.filter("date IS NOT NULL")
        .groupBy("campaign_id", "date")
        .agg(F.count("*").alias("ad_rows"), F.sum(to_cents("spend_usd")).alias("cents"))
    )
    channel_state = F.struct(
        F.isnotnull("state").alias("matched"), F.col("state.channel").alias("channel")
    )
    changes = start_of_day_states(states).select(
        "campaign_id", "date", channel_state.alias("known")
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("date")
    matched = F.coalesce("known.matched", F.lit(False)).alias("matched")
    return (
        daily_spend.unionByName(changes, allowMissingColumns=True)
        .withColumn("known", F.last("known", ignorenulls=True).over(campaign_window))
        .filter("ad_rows IS NOT NULL")
        .groupBy(
            "campaign_id", month_start("date").alias("month"), matched, "known.channel"
        )
        .agg(*sums("ad_rows", "cents"))
        .groupBy("month", "matched", "channel")
        .agg(
            *sums("ad_rows"),
            F.count("campaign_id").alias("campaigns"),
            to_dollars(F.sum("cents")).alias("spend"),
        )
        .withColumn("month", month_label("month"))
    )
