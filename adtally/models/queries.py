"""Entry points that fit each model on the data in a warehouse directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.changes.history import build_campaign_states
from adtally.models import (
    allocation,
    attribution,
    bootstrap,
    clusters,
    early_warning,
    elasticity,
    factors,
    forecast,
    media_mix,
    uplift,
)
from adtally.operators.classification import with_flags
from adtally.reports.breakdowns import segment_shares
from adtally.sources.scratch import materialize
from adtally.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default start dates of the holdout periods used to evaluate the predictive models.
WARNING_CUTOFF = date(2025, 3, 1)
FORECAST_START = date(2025, 6, 1)
MIX_HOLDOUT_START = date(2025, 6, 16)


def channel_roas_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each channel's mean ROAS."""
    return bootstrap.channel_roas_interval(
        Warehouse(spark, data_dir).unflagged_master()
    )


def budget_optimizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each region's spend to maximise revenue."""
    return allocation.budget_optimizer(Warehouse(spark, data_dir).stored_master())


def roas_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROAS expected from channel, type and region effects, and the lift over it."""
    return factors.roas_factor_fit(Warehouse(spark, data_dir).unflagged_master())


def segment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROAS attributable to each audience segment."""
    warehouse = Warehouse(spark, data_dir)
    shares = segment_shares(
        warehouse.table("audience_segments"), warehouse.unflagged_master()
    )
    return attribution.segment_attribution(shares)


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of daily revenue with respect to daily spend, per channel."""
    return elasticity.spend_elasticity(*Warehouse(spark, data_dir).master_and_totals())


def media_mix_model(
    spark: SparkSession, data_dir: str, holdout_start: date = MIX_HOLDOUT_START
) -> DataFrame:
    """Estimate each channel's adstock, saturation and contribution to each region's revenue."""
    master, daily_totals = Warehouse(spark, data_dir).master_and_totals()
    return media_mix.media_mix_model(master, daily_totals, holdout_start)


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into five clusters by performance."""
    return clusters.campaign_clusters(Warehouse(spark, data_dir).stored_master())


def underperformer_early_warning(
    spark: SparkSession, data_dir: str, cutoff: date = WARNING_CUTOFF
) -> DataFrame:
    """Predict risk for campaigns starting on or after ``cutoff`` and log evaluation metrics."""
    master, daily_totals = Warehouse(spark, data_dir).master_and_totals()
    scored = early_warning.underperformer_early_warning(
        with_flags(materialize(master)), daily_totals, cutoff
    )
    log.info("early warning quality: %s", early_warning.evaluate_risk_scores(scored))
    return scored


def channel_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily channel revenue from ``start``; log model and baseline errors."""
    master, daily_totals = Warehouse(spark, data_dir).master_and_totals()
    daily_forecast = materialize(
        forecast.channel_revenue_forecast(materialize(master), daily_totals, start)
    )
    log.info("revenue forecast: %s", forecast.forecast_errors(daily_forecast))
    return daily_forecast


def _compute_uplift(warehouse: Warehouse) -> DataFrame:
    states = build_campaign_states(
        warehouse.unambiguous_campaigns(), warehouse.table("campaign_edits")
    )
    return uplift.budget_change_uplift(*warehouse.master_and_totals(), states)


def budget_change_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental spend and revenue per budget change, or why they cannot be estimated."""
    return _compute_uplift(Warehouse(spark, data_dir)).drop("control_errors")


def budget_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the return on budget increases and the loss from budget cuts, per channel."""
    return uplift.budget_change_summary(
        materialize(_compute_uplift(Warehouse(spark, data_dir)))
    )
