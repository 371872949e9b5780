"""Point-in-time snapshots of the master: month-end history and a pause rule backtest.

To avoid rebuilding the master for each snapshot, the feeds are scanned once and aggregated by
*cutoff*, the first snapshot boundary (a midnight) after each row was received. Running totals per
campaign then produce all snapshots at once, and each is flagged against its own quartiles.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import month_label, month_start, week_start
from adtally.functions.numeric import or_zero, sum_where, sums, to_dollars
from adtally.operators import classification, cleaning, rollup
from adtally.operators.master import with_valid_kpis
from adtally.sources import schemas
from adtally.sources.scratch import materialize
from adtally.sources.versioned import MonthPartitionedTable

_MASTER_COLUMNS = (
    "campaign_id channel budget_usd total_spend total_revenue active_days ctr cvr roas "
    "underperforming_flags performance_tier"
).split()
_HISTORY_SCHEMA = schemas.make_schema(
    date=schemas.DATE,
    **{name: schemas.MASTER[name].dataType for name in _MASTER_COLUMNS},
    previous_tier=schemas.STRING,
)


def _next_month_start(moment: str) -> Column:
    return F.add_months(month_start(F.col(moment).cast("date")), 1)


def _next_monday(moment: str) -> Column:
    return F.next_day(F.col(moment).cast("date"), "Monday")


def _activity_with_cutoff(
    ads: DataFrame, conversions: DataFrame, cutoff_fn: Callable[[str], Column]
) -> DataFrame:
    """Convert the raw feeds to activity rows with a ``cutoff`` column.

    Invalid ad rows are kept with a null id, because they still count toward the latest cutoff.
    """
    id_if_valid = F.when(cleaning.ad_drop_reason().isNull(), F.col("campaign_id"))
    ads = ads.withColumns({"campaign_id": id_if_valid, "ctr": cleaning.daily_ctr()})
    conversion_activity = rollup.conversion_activity(
        cleaning.clean_conversions(conversions), "received_at"
    )
    activity = rollup.ad_activity(ads, "received_at").unionByName(conversion_activity)
    return activity.withColumn("cutoff", cutoff_fn("received_at"))


def _cumulative_totals_by_cutoff(
    increments: DataFrame,
    last_cutoff: date | None,
    step: str,
    **extra_aggregates: Column,
) -> DataFrame:
    """Return running totals per campaign and cutoff with new data, and the cutoffs they apply to.

    ``extra_aggregates`` are also computed cumulatively up to the cutoff. When several rows share a
    cutoff, all but the last have an empty validity range and are dropped.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("cutoff")
    aggregates = {
        name: F.sum(name) for name in rollup.METRIC_COLUMNS
    } | extra_aggregates
    interval = F.expr(f"INTERVAL {step}")
    valid_until = F.coalesce(
        F.lead("cutoff").over(campaign_window) - interval, F.lit(last_cutoff)
    ).cast("date")
    running_totals = {
        name: aggregate.over(campaign_window) for name, aggregate in aggregates.items()
    }
    totals = rollup.to_lifetime_totals(
        increments.withColumns(running_totals | {"until": valid_until})
    )
    kpis = with_valid_kpis(totals.filter("cutoff <= until"))
    return kpis.withColumn("cutoffs", F.sequence("cutoff", "until", interval))


def _masters(cumulative_totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per campaign and cutoff, flagged against that cutoff's thresholds."""
    cutoff = F.explode("cutoffs").alias("cutoff")
    kpis = materialize(
        cumulative_totals.select(
            "campaign_id", cutoff, "ctr", "cvr", "roas", *extra_columns
        )
    )
    # One row per calendar week or month, so small enough to broadcast at any data size.
    thresholds = F.broadcast(classification.rate_thresholds(kpis, "cutoff"))
    return classification.with_flags(kpis.join(thresholds, "cutoff"))


def build_month_end_masters(
    states: DataFrame,
    ads: DataFrame,
    conversions: DataFrame,
    target_month: date | None = None,
) -> DataFrame:
    """Build month-end master snapshots for all months, or only for ``target_month``.

    Takes the output of ``history.build_campaign_states`` and the raw feeds. ``target_month`` and
    the ``date`` column identify a month by its first day. Each snapshot includes the rows received
    and the edits made before the start of the next month.
    """
    activity = rollup.to_partial_aggregates(
        _activity_with_cutoff(ads, conversions, _next_month_start)
    )
    partials = materialize(rollup.merge_partials(activity, "cutoff"))
    (last_cutoff,) = partials.agg(F.max("cutoff")).first()
    block_window = Window.partitionBy("campaign_id", "day_block").orderBy("cutoff")
    seen_mask = or_zero(
        F.bit_or("day_mask").over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    new_days = F.bit_count(F.col("day_mask").bitwiseAND(F.bitwise_not(seen_mask)))
    facts = partials.filter("campaign_id IS NOT NULL").withColumn("new_days", new_days)
    edits = states.groupBy(
        "campaign_id", _next_month_start("valid_from").alias("cutoff")
    ).agg(F.max(F.struct("valid_from", "state")).alias("version"))
    edits = edits.filter(F.isnull("cutoff") | (F.col("cutoff") <= F.lit(last_cutoff)))
    cumulative_totals = _cumulative_totals_by_cutoff(
        facts.unionByName(edits, allowMissingColumns=True),
        last_cutoff,
        "1 MONTH",
        new_days=F.sum("new_days"),
        version=F.max("version"),
    )
    funded = cumulative_totals.select("*", "version.state.*").filter(
        cleaning.is_funded()
    )
    if target_month:
        required_cutoffs = F.array(
            F.lit(target_month), F.add_months(F.lit(target_month), 1)
        )
        funded = funded.withColumn(
            "cutoffs", F.array_intersect("cutoffs", required_cutoffs)
        )
    masters = _masters(
        funded, "channel", "budget_usd", "total_spend", "total_revenue", "new_days"
    )
    month_window = Window.partitionBy("campaign_id").orderBy(
        F.year("cutoff") * 12 + F.month("cutoff")
    )
    history = classification.with_tier(masters).withColumns(
        {
            "date": F.add_months("cutoff", -1),
            "active_days": or_zero("new_days").cast("int"),
            "previous_tier": F.max("performance_tier").over(
                month_window.rangeBetween(-1, -1)
            ),
        }
    )
    return (
        history.filter(F.col("date") == target_month) if target_month else history
    ).select(_HISTORY_SCHEMA.names)


class MasterHistory:
    """Stored month-end master snapshots, partitioned by month."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MonthPartitionedTable(spark, root, _HISTORY_SCHEMA)

    def backfill(
        self,
        states: DataFrame,
        ads: DataFrame,
        conversions: DataFrame,
        month: str | None = None,
    ) -> None:
        """Overwrite all month partitions, or only the given ``month`` (e.g. ``"2025-03"``)."""
        target_month = date.fromisoformat(f"{month}-01") if month else None
        masters = build_month_end_masters(states, ads, conversions, target_month)
        self._table.replace_months(masters, "backfill", also=self._numbers(month) or ())

    @staticmethod
    def _numbers(month: str | None) -> list[int] | None:
        return [int(month.replace("-", ""))] if month else None

    def read(self, month: str | None = None) -> DataFrame:
        """Return one row per month and campaign, optionally filtered to ``month``."""
        snapshots = self._table.read(self._numbers(month))
        return snapshots.select(
            month_label("date").alias("month"), *_HISTORY_SCHEMA.names[1:]
        )


def pause_rule_backtest(
    campaigns: DataFrame, ads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute the spend saved and revenue lost by pausing underperformers at Monday reviews.

    ``campaigns`` must be funded and unique by id; the feeds are raw. Each review uses only rows
    received before it. A campaign is paused at the first in-flight review that flags it as
    underperforming, and all spend and revenue dated on or after that review count as saved or lost.
    """
    activity = _activity_with_cutoff(ads, conversions, _next_monday)
    by_week = activity.groupBy(
        "campaign_id", "cutoff", week_start("date").alias("week")
    )
    weekly_totals = materialize(by_week.agg(*sums(*rollup.METRIC_COLUMNS)))
    # The last cutoff falls after all received rows, so it provides the final flags.
    (last_cutoff,) = weekly_totals.agg(F.max("cutoff")).first()
    cumulative_totals = _cumulative_totals_by_cutoff(
        weekly_totals.filter("campaign_id IS NOT NULL"), last_cutoff, "7 DAYS"
    )
    reviews = _masters(
        cumulative_totals.join(campaigns, "campaign_id"), "start_date", "end_date"
    )
    is_final = F.col("cutoff") == F.lit(last_cutoff)
    flags = F.col("underperforming_flags")
    in_flight = F.expr("cutoff >= start_date AND cutoff < end_date")
    should_pause = ~is_final & in_flight & classification.is_underperformer()
    first_pauses = reviews.groupBy("campaign_id").agg(
        F.min(F.when(should_pause, F.struct("cutoff", flags, "roas"))).alias("pause"),
        F.max(F.when(is_final, flags)).alias("final_flags"),
    )
    is_after_pause = F.col("week") >= F.col("pause.cutoff")
    return (
        first_pauses.filter("pause IS NOT NULL")
        .join(weekly_totals, "campaign_id")
        .groupBy(first_pauses.columns)
        .agg(
            *(
                sum_where(is_after_pause, name).alias(name)
                for name in rollup.METRIC_COLUMNS
            )
        )
        .select(
            "campaign_id",
            F.col("pause.cutoff").alias("paused_on"),
            F.col("pause.underperforming_flags").alias("flags_at_pause"),
            F.col("pause.roas").alias("roas_at_pause"),
            to_dollars("spend_cents").alias("spend_saved"),
            to_dollars("revenue_cents").alias("revenue_lost"),
            to_dollars(F.col("spend_cents") - F.col("revenue_cents")).alias("net_gain"),
            "final_flags",
        )
    )
