"""Alerts for campaigns that have used most or all of their budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import week_start
from adtally.functions.numeric import sums, to_cents, to_dollars
from adtally.operators.cleaning import clean_ads
from adtally.sources import schemas
from adtally.sources.scratch import materialize
from adtally.sources.versioned import ChangeLogTable, read_parquet
from adtally.streaming.job import StreamJob

# Alert thresholds, as percentages of the budget.
ALERT_LEVELS = (80, 100)

_THRESHOLD_COLUMNS = ("level_pct", "budget_usd", "before")
_SPEND_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING, received_at=schemas.TIMESTAMP, cents=schemas.LONG
)
_SETTLED_SPEND_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING, cents=schemas.LONG
)
_ALERT_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING,
    level_pct=schemas.INT,
    alert_at=schemas.TIMESTAMP,
    spend_at_alert=schemas.TOTAL,
    budget_usd=schemas.AMOUNT,
)


def _aggregate_by_time_bucket(df: DataFrame, bucket: Column, *kept: str) -> DataFrame:
    return df.groupBy("campaign_id", *kept, bucket.alias("slot")).agg(
        *sums("cents"),
        F.count("*").alias("rows"),
        F.min("received_at").alias("alert_at"),
    )


def _find_crossing_buckets(bucket_totals: DataFrame) -> DataFrame:
    """Return the time bucket in which spend reaches each threshold, with prior spend in ``before``."""
    bucket_window = Window.partitionBy("campaign_id", "level_pct").orderBy("slot")
    threshold = F.col("level_pct") * to_cents("budget_usd")
    return (
        bucket_totals.withColumn(
            "after", F.col("before") + F.sum("cents").over(bucket_window)
        )
        .withColumn("before", F.col("after") - F.col("cents"))
        .filter(
            (F.col("before") * 100 < threshold) & (F.col("after") * 100 >= threshold)
        )
        .filter("slot IS NOT NULL")
    )


def _refine_crossings(
    spend: DataFrame, crossings: DataFrame, bucket: Column, finer_bucket: Column
) -> DataFrame:
    """Narrow crossings from ``bucket`` granularity down to ``finer_bucket`` granularity."""
    crossing_buckets = crossings.select("campaign_id", "slot", *_THRESHOLD_COLUMNS)
    bucket_spend = spend.withColumn("slot", bucket).join(
        crossing_buckets, ["campaign_id", "slot"]
    )
    return _find_crossing_buckets(
        _aggregate_by_time_bucket(bucket_spend, finer_bucket, *_THRESHOLD_COLUMNS)
    )


def find_budget_crossings(
    spend: DataFrame,
    campaigns: DataFrame,
    levels: Sequence[int] = ALERT_LEVELS,
    crowded_rows: int = 100_000,
) -> DataFrame:
    """Find the timestamp at which each campaign's cumulative spend reaches each budget threshold.

    ``spend`` holds ``cents`` by campaign and ``received_at``. A null timestamp marks prior spend,
    which counts toward the total but raises no alert itself. To avoid sorting all rows of a skewed
    campaign in one task, crossings are first narrowed to a week and then, if any such week has
    more than ``crowded_rows`` rows, to a second.
    """
    received_at = F.col("received_at")
    bucket = week_start(received_at.cast("date"))
    weekly_spend = (
        _aggregate_by_time_bucket(spend, bucket)
        .join(campaigns.select("campaign_id", "budget_usd"), "campaign_id")
        .withColumns({"level_pct": F.explode(F.lit(list(levels))), "before": F.lit(0)})
    )
    crossings = materialize(_find_crossing_buckets(weekly_spend))
    if not crossings.filter(F.col("rows") > crowded_rows).isEmpty():
        epoch_second = F.expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01')")
        crossings = materialize(
            _refine_crossings(spend, crossings, bucket, epoch_second)
        )
        bucket = epoch_second
    alerts = _refine_crossings(spend, crossings, bucket, received_at)
    return alerts.withColumn("spend_at_alert", to_dollars("after")).select(
        _ALERT_SCHEMA.names
    )


def _sum_by_campaign(spend: DataFrame, *kept: str) -> DataFrame:
    return spend.groupBy("campaign_id", *kept).agg(*sums("cents"))


class BudgetAlertJob(StreamJob):
    """Emits each budget alert exactly once from an ad feed ordered by ``received_at``.

    Alerts are append-only. Rows with the same ``received_at`` are counted together even if they
    span micro-batches, so spend at the latest timestamp stays pending until a later timestamp
    arrives or ``flush`` finalizes it.
    """

    @property
    def _settled(self) -> ChangeLogTable:
        return ChangeLogTable(
            self.spark, self.table_dir, _SETTLED_SPEND_SCHEMA, _sum_by_campaign
        )

    def _pending(self) -> DataFrame:
        return read_parquet(
            self.spark, _SPEND_SCHEMA, self._settled.parts("pending", newest_only=True)
        )

    def start(self, ads: DataFrame, campaigns: DataFrame) -> StreamingQuery:
        """Start monitoring budgets on the raw ad feed. ``campaigns`` must have unique ids."""
        spend = (
            clean_ads(ads)
            .withColumn("cents", to_cents("spend_usd"))
            .select(_SPEND_SCHEMA.names)
        )
        return self._commit_each_batch(
            spend,
            self._settled,
            lambda batch, label: self._advance(batch, campaigns, label),
        )

    def _advance(self, batch: DataFrame, campaigns: DataFrame, label: str) -> None:
        spend = self._pending().unionByName(batch)
        # Collect as a string, because a Python datetime would come back in the session time zone.
        (max_received_at,) = spend.agg(F.max("received_at").cast("string")).first()
        is_final = F.col("received_at") < F.lit(max_received_at).cast(schemas.TIMESTAMP)
        self._settle(spend, is_final, campaigns, label)

    def flush(self, campaigns: DataFrame) -> None:
        """Emit pending alerts. The job must be stopped and its feed complete up to the last row."""
        self._settle(self._pending(), F.lit(True), campaigns, "flush")

    def _settle(
        self, spend: DataFrame, is_final: Column, campaigns: DataFrame, label: str
    ) -> None:
        final_spend = spend.filter(is_final)
        spend_to_date = self._settled.read().unionByName(
            final_spend, allowMissingColumns=True
        )
        self._settled.add(
            _sum_by_campaign(final_spend),
            label,
            alerts=find_budget_crossings(spend_to_date, campaigns),
            pending=_sum_by_campaign(spend.filter(~is_final), "received_at"),
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far, without duplicates."""
        return read_parquet(self.spark, _ALERT_SCHEMA, self._settled.parts("alerts"))
