"""Entry points that run each time series analysis on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.dates import month_start, week_start
from adtally.operators import rollup
from adtally.sources.scratch import materialize
from adtally.timeline import daily, flights, periods
from adtally.warehouse import Warehouse


def campaign_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery, conversion and financial KPIs per campaign and day."""
    return daily.campaign_daily_kpis(Warehouse(spark, data_dir).daily_totals())


def rolling_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's trailing 7-day and 28-day spend, revenue and ROAS."""
    return daily.rolling_campaign_kpis(Warehouse(spark, data_dir).daily_totals())


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a campaign's spend spiked or dropped relative to its trailing median."""
    return daily.spend_anomalies(Warehouse(spark, data_dir).daily_ad_totals())


def spend_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROAS against effective spend (geometric adstock with a one-day half-life)."""
    return daily.spend_carryover(Warehouse(spark, data_dir).daily_totals())


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges within each flight in which no ads were delivered."""
    warehouse = Warehouse(spark, data_dir)
    partials = materialize(
        rollup.merge_partials(rollup.to_partial_aggregates(warehouse.activity()))
    )
    return flights.delivery_gaps(
        warehouse.master_of(partials), rollup.delivery_days(partials)
    )


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cumulative spend with its linearly prorated budget."""
    master, daily_totals = Warehouse(spark, data_dir).master_and_totals()
    return flights.budget_pacing(master, daily_totals.filter("impressions > 0"))


def payback_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each campaign broke even."""
    return flights.payback_dates(*Warehouse(spark, data_dir).master_and_totals())


def activity_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and revenue trends by channel and activity month."""
    return periods.activity_month_trend(
        *Warehouse(spark, data_dir).master_and_totals(month_start)
    )


def cohort_roas_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative ROAS per start-month cohort, by weeks since launch."""
    return periods.cohort_roas_curve(*Warehouse(spark, data_dir).master_and_totals())


def weekly_flag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of underperforming weeks, to distinguish persistent issues from one-off dips."""
    return periods.weekly_flag_streaks(
        *Warehouse(spark, data_dir).master_and_totals(week_start)
    )
