"""Entry points that run each report on the master table of a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.classification import with_flags, with_thresholds
from adtally.reports import (
    breakdowns,
    charts,
    competition,
    executive,
    performance,
    standings,
)
from adtally.sources.scratch import create_scratch_folder
from adtally.sources.versioned import publish_snapshot
from adtally.warehouse import Warehouse


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, revenue, ROAS and average rates across all campaigns."""
    return performance.kpi_summary(Warehouse(spark, data_dir).master())


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by ROAS and click-through rate."""
    return performance.channel_ranking(Warehouse(spark, data_dir).unflagged_master())


def underperformer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns to pause or review, with the spend at risk."""
    campaigns = with_thresholds(Warehouse(spark, data_dir).stored_master())
    return performance.underperformer_actions(with_flags(campaigns))


def type_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ROAS of each campaign type in the five main channels."""
    return performance.type_channel_matrix(
        Warehouse(spark, data_dir).unflagged_master()
    )


def budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's budget utilization and its channel's cumulative spend."""
    return performance.budget_utilization(Warehouse(spark, data_dir).stored_master())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by start month, with the month-over-month change."""
    return performance.monthly_trend(Warehouse(spark, data_dir).unflagged_master())


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by ROAS."""
    return performance.top_campaigns(Warehouse(spark, data_dir).unflagged_master())


def region_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of spend within each region."""
    return performance.region_channel_share(
        Warehouse(spark, data_dir).unflagged_master()
    )


def master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the master table."""
    return charts.master_preview(Warehouse(spark, data_dir).full_master())


def channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by average rates and ROAS."""
    return charts.channel_comparison(Warehouse(spark, data_dir).unflagged_master())


def type_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign types by ROAS, conversion rate and cost per acquisition."""
    return charts.type_efficiency(Warehouse(spark, data_dir).unflagged_master())


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns by number of underperformance flags."""
    return charts.flag_distribution(Warehouse(spark, data_dir).master())


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns by performance tier."""
    return charts.tier_distribution(Warehouse(spark, data_dir).unflagged_master())


def worst_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten underperformers with the lowest ROAS."""
    return charts.worst_underperformers(Warehouse(spark, data_dir).master())


def spend_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the spend vs. revenue bubble chart."""
    return charts.spend_vs_revenue(Warehouse(spark, data_dir).unflagged_master())


def breakeven_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference lines for the spend vs. revenue chart."""
    return charts.breakeven_lines(Warehouse(spark, data_dir).unflagged_master())


def roas_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the ROAS heatmap by channel and campaign type."""
    return charts.roas_pivot(Warehouse(spark, data_dir).stored_master())


def roas_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROAS heatmap in wide format, with one column per campaign type."""
    return charts.roas_heatmap(Warehouse(spark, data_dir).stored_master())


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, revenue and ROAS by start month, to two decimal places."""
    return charts.monthly_totals(Warehouse(spark, data_dir).unflagged_master())


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight headline KPIs formatted for display."""
    return executive.kpi_dashboard(Warehouse(spark, data_dir).master())


def wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend on campaigns below break-even ROAS."""
    return executive.wasted_spend(Warehouse(spark, data_dir).unflagged_master())


def best_worst_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst channel, campaign type and region by average ROAS."""
    return executive.best_worst_groups(Warehouse(spark, data_dir).unflagged_master())


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that support the recommendations."""
    return executive.executive_summary(Warehouse(spark, data_dir).master())


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three budget recommendations as text."""
    return executive.recommendations(Warehouse(spark, data_dir).master())


def recommendation_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's projected spend and revenue under the recommendations."""
    return executive.recommendation_what_if(Warehouse(spark, data_dir).master())


def roas_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's row number, rank and quartile by ROAS."""
    return standings.roas_quartiles(Warehouse(spark, data_dir).unflagged_master())


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto curve of revenue across campaigns."""
    return standings.revenue_concentration(
        Warehouse(spark, data_dir).unflagged_master()
    )


def channel_peer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each campaign against its own channel's thresholds."""
    return standings.channel_peer_flags(Warehouse(spark, data_dir).master())


def top_campaigns_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by ROAS for each region and channel."""
    return standings.top_campaigns_per_market(
        Warehouse(spark, data_dir).stored_master()
    )


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard extract to ``output_dir`` or a scratch folder and read it back."""
    cube = breakdowns.kpi_cube(Warehouse(spark, data_dir).master())
    return publish_snapshot(
        cube, output_dir or create_scratch_folder(spark, "kpi-cube")
    )


def roas_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels and campaign types that consistently meet or miss the minimum ROAS."""
    return breakdowns.roas_consistency(Warehouse(spark, data_dir).unflagged_master())


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience segments by allocated spend and revenue."""
    warehouse = Warehouse(spark, data_dir)
    return breakdowns.segment_performance(
        warehouse.table("audience_segments"), warehouse.master()
    )


def competing_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's competitors in the same region and channel."""
    return competition.competing_campaigns(Warehouse(spark, data_dir).stored_master())
