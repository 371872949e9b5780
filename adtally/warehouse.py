"""Read the Parquet warehouse tables and build the base DataFrames used by most analyses."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.numeric import sums
from adtally.operators import cleaning, rollup
from adtally.operators.classification import with_flags, with_tier
from adtally.operators.master import classify_campaigns, valid_campaign_kpis
from adtally.sources import schemas
from adtally.sources.scratch import materialize

# Predicate pushdown still prunes row groups by their statistics. Dictionary filtering prunes no
# additional row groups for range predicates such as "spend > 0" and can cost more than the scan.
_READ_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}


@dataclass(frozen=True)
class Warehouse:
    """Reader for ``schemas.TABLES``, each a file or directory at ``<data_dir>/<name>.parquet``.

    Results are not cached between calls, so keep a reference to a DataFrame to reuse it.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        reader = self.spark.read.schema(schemas.TABLES[name]).options(**_READ_OPTIONS)
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    def clean_campaigns(self) -> DataFrame:
        """Return the funded campaigns."""
        return cleaning.clean_campaigns(self.table("campaigns"))

    def unambiguous_campaigns(self) -> DataFrame:
        """Return the funded campaigns with a unique, non-null ID."""
        return cleaning.unambiguous_campaigns(self.clean_campaigns())

    def clean_ads(self) -> DataFrame:
        """Return the ad performance rows that pass validation."""
        return cleaning.clean_ads(self.table("ad_performance"))

    def clean_conversions(self) -> DataFrame:
        """Return the conversion rows with refunds clamped to a lower bound."""
        return cleaning.clean_conversions(self.table("daily_conversions"))

    def activity(self) -> DataFrame:
        """Return the union of the cleaned ad and conversion feeds."""
        return rollup.union_activity(self.clean_ads(), self.clean_conversions())

    def daily_totals(self) -> DataFrame:
        """Aggregate both cleaned feeds by campaign and day."""
        return rollup.daily_totals(self.activity())

    def daily_ad_totals(self) -> DataFrame:
        """Aggregate only the cleaned ad feed by campaign and day."""
        return rollup.daily_totals(rollup.ad_activity(self.clean_ads()))

    def unflagged_master(self) -> DataFrame:
        """Return ``master`` without flags as a lazy plan, the cheapest input for a single pass."""
        return self.master_of(self.activity())

    def master_of(self, activity: DataFrame) -> DataFrame:
        """Build ``unflagged_master`` from all activity, either raw or aggregated at any grain."""
        return with_tier(
            valid_campaign_kpis(
                self.clean_campaigns(), rollup.lifetime_totals(activity)
            )
        )

    def master_and_totals(
        self, period: Callable[[str], Column] = F.col
    ) -> tuple[DataFrame, DataFrame]:
        """Compute ``unflagged_master`` and ``daily_totals`` in a single scan of the feeds.

        ``period`` truncates ``date`` to a coarser grain for analyses that do not need daily data.
        Rows with a null date contribute only to the master table.
        """
        activity_with_id = self.activity().filter("campaign_id IS NOT NULL")
        by_period = activity_with_id.groupBy(
            "campaign_id", period("date").alias("date")
        )
        totals = materialize(by_period.agg(*sums(*rollup.METRIC_COLUMNS)))
        return self.master_of(totals), totals.filter("date IS NOT NULL")

    def stored_master(self) -> DataFrame:
        """Eagerly materialize ``unflagged_master`` so that repeated reads are cheap."""
        return materialize(self.unflagged_master())

    def master(self) -> DataFrame:
        """Return ``stored_master`` with the flag columns added.

        Omits three metrics that no report uses and that require a second shuffle:
        ``avg_daily_ctr``, ``active_days`` and ``avg_order_value``.
        """
        return with_flags(self.stored_master())

    def full_master(self) -> DataFrame:
        """Return the published version of ``master``, with all 30 columns."""
        kpis = valid_campaign_kpis(
            self.clean_campaigns(), rollup.campaign_rollup(self.activity())
        )
        return classify_campaigns(materialize(kpis))
