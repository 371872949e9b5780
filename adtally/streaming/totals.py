"""Streaming totals per campaign, per channel and week, and per campaign and day.

Lateness is determined by each row's ``received_at`` rather than a watermark, so the results do not
depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.functions.dates import DAYS_PER_WEEK, week_start
from adtally.functions.numeric import or_zero, sum_where, to_cents, to_dollars
from adtally.operators import rollup
from adtally.operators.classification import flag_columns, with_tier
from adtally.operators.cleaning import clean_ads, clean_conversions
from adtally.operators.kpis import with_kpis
from adtally.sources import schemas
from adtally.sources.versioned import (
    ChangeLogTable,
    MonthPartitionedTable,
    SnapshotTable,
    collect_month_keys,
)
from adtally.streaming.job import StreamJob

# Allowed lateness: a day or week accepts rows for this many days after it ends.
GRACE_DAYS = 7

_LIVE_KPIS = ("ctr", "cvr", "cpa", "roas")
_LIVE_COLUMNS = (
    "campaign_id",
    "total_impressions",
    "total_clicks",
    "total_spend",
    "total_conversions",
    "total_revenue",
    *_LIVE_KPIS,
    "flag_low_roas",
    "performance_tier",
)
_CHANNEL_WEEK_SCHEMA = schemas.make_schema(
    channel=schemas.STRING,
    week_start=schemas.DATE,
    ad_rows=schemas.LONG,
    impressions=schemas.LONG,
    clicks=schemas.LONG,
    spend=schemas.TOTAL,
    late_rows=schemas.LONG,
    late_spend=schemas.TOTAL,
)
_CAMPAIGN_DAY_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING,
    date=schemas.DATE,
    spend=schemas.TOTAL,
    conversions=schemas.LONG,
    revenue=schemas.TOTAL,
    status=schemas.STRING,
)


def _is_within_grace_period(period_start: Column | str, period_days: int) -> Column:
    cutoff_date = F.date_add(period_start, period_days + GRACE_DAYS)
    return F.col("received_at").cast("date") < cutoff_date


def _sum_columns(schema: StructType, *names: str) -> list[Column]:
    return [F.sum(name).cast(schema[name].dataType).alias(name) for name in names]


def _latest_per_campaign(changes: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_LIVE_COLUMNS), "change_no").alias("latest")
    return changes.groupBy("campaign_id").agg(latest).select("latest.*")


class LiveCampaignKpiJob(StreamJob):
    """Maintains the current totals, KPIs and tier for each campaign id that has ads.

    The state holds five sums per id, so conversions that arrive before the first ad are not lost.
    Each batch upserts only the campaigns it affected.
    """

    @property
    def _table(self) -> ChangeLogTable:
        schema = StructType([schemas.MASTER[name] for name in _LIVE_COLUMNS])
        return ChangeLogTable(self.spark, self.table_dir, schema, _latest_per_campaign)

    def start(self, ads: DataFrame, conversions: DataFrame) -> StreamingQuery:
        """Start consuming the raw ad and conversion feeds."""
        activity = rollup.union_activity(clean_ads(ads), clean_conversions(conversions))
        kpis = with_tier(with_kpis(rollup.lifetime_totals(activity), *_LIVE_KPIS))
        updates = kpis.withColumn("flag_low_roas", flag_columns()["flag_low_roas"])
        return self._commit_each_batch(updates, self._table, self._table.add)

    def read(self) -> DataFrame:
        """Return the current row for each campaign."""
        return self._table.read()


class WeeklyChannelTotalsJob(StreamJob):
    """Aggregates ad delivery per channel and week, counting late-arriving rows separately."""

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_dir, _CHANNEL_WEEK_SCHEMA)

    def start(self, ads: DataFrame, campaigns: DataFrame) -> StreamingQuery:
        """Consume the raw ad feed. ``campaigns`` must have unique ids; unmatched ids get a null channel."""
        dated_ads = (
            clean_ads(ads)
            .filter("date IS NOT NULL")
            .withColumn("week_start", week_start("date"))
            .withColumn("timely", _is_within_grace_period("week_start", DAYS_PER_WEEK))
        )
        channels = campaigns.select("campaign_id", "channel")
        return self._commit_each_batch(
            dated_ads,
            self._table,
            lambda batch, label: self._add(batch, channels, label),
        )

    def _add(self, batch: DataFrame, channels: DataFrame, label: str) -> None:
        is_on_time = F.col("timely")
        spend_cents = to_cents("spend_usd")
        # Pre-aggregate to one row per campaign and week to avoid skew in the join.
        campaign_weeks = batch.groupBy("campaign_id", "week_start").agg(
            F.count_if(is_on_time).alias("ad_rows"),
            sum_where(is_on_time, "impressions").alias("impressions"),
            sum_where(is_on_time, "clicks").alias("clicks"),
            to_dollars(sum_where(is_on_time, spend_cents)).alias("spend"),
            F.count_if(~is_on_time).alias("late_rows"),
            to_dollars(sum_where(~is_on_time, spend_cents)).alias("late_spend"),
        )
        batch_totals = campaign_weeks.join(channels, "campaign_id", "left").drop(
            "campaign_id"
        )
        channel_col, week_col, *metric_cols = _CHANNEL_WEEK_SCHEMA.names
        channel_weeks = (
            self._table.read().unionByName(batch_totals).groupBy(channel_col, week_col)
        )
        self._table.replace(
            channel_weeks.agg(*_sum_columns(_CHANNEL_WEEK_SCHEMA, *metric_cols)), label
        )

    def read(self) -> DataFrame:
        """Return totals per channel and week, including weeks that are still open."""
        return self._table.read()


class SpendRevenueMatchJob(StreamJob):
    """Reconciles each campaign's daily spend with its orders, flagging days found in only one feed.

    The output table serves as the state. Rows past the grace period are dropped, so a batch rewrites
    only month partitions that still have open days, and work per batch does not grow with history.
    """

    @property
    def _table(self) -> MonthPartitionedTable:
        return MonthPartitionedTable(self.spark, self.table_dir, _CAMPAIGN_DAY_SCHEMA)

    def start(self, ads: DataFrame, conversions: DataFrame) -> StreamingQuery:
        """Start consuming the raw ad and conversion feeds."""
        is_eligible = F.isnotnull("campaign_id") & _is_within_grace_period("date", 1)
        spend = (
            clean_ads(ads)
            .filter(is_eligible)
            .select("campaign_id", "date", F.col("spend_usd").alias("spend"))
        )
        orders = (
            clean_conversions(conversions)
            .filter(is_eligible)
            .select(
                "campaign_id",
                "date",
                or_zero("conversions").alias("conversions"),
                or_zero("revenue_usd").alias("revenue"),
            )
        )
        activity = spend.unionByName(orders, allowMissingColumns=True)
        return self._commit_each_batch(activity, self._table, self._add)

    def _add(self, batch: DataFrame, label: str) -> None:
        status = (
            F.when(F.isnull("revenue"), "ads_only")
            .when(F.isnull("spend"), "conversions_only")
            .otherwise("matched")
        )
        daily_totals = (
            self._table.read(collect_month_keys(batch))
            .drop("status")
            .unionByName(batch)
            .groupBy("campaign_id", "date")
            .agg(*_sum_columns(_CAMPAIGN_DAY_SCHEMA, "spend", "conversions", "revenue"))
        )
        self._table.replace_months(daily_totals.withColumn("status", status), label)

    def read(self) -> DataFrame:
        """Return one row per campaign and day, including days that are still open."""
        return self._table.read()
