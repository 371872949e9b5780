"""Whole sets of reports, computed from one snapshot of the master and published together."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.numeric import or_zero
from adtally.plans.publishing import read_master
from adtally.plans.reporting_table import ReportingTable
from adtally.reports import charts, executive, performance
from adtally.session import run_concurrently
from adtally.sources.scratch import materialize
from adtally.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]

# The reports of each pack, with the column whose sum is the report's control total.
SQL_REPORTS: dict[Report, str | None] = {
    performance.kpi_summary: "total_spend",
    performance.channel_ranking: "total_spend",
    performance.underperformer_actions: "spend_at_risk",
    performance.type_channel_matrix: "overall_avg_roas",
    performance.budget_utilization: "actual_spend",
    performance.monthly_trend: "total_spend",
    performance.top_campaigns: "spend",
    performance.region_channel_share: "total_spend",
}
ANALYSIS_REPORTS: dict[Report, str | None] = {
    charts.master_preview: "total_spend",
    executive.kpi_dashboard: None,
    charts.channel_comparison: "total_spend",
    charts.type_efficiency: "total_rev",
    charts.flag_distribution: "campaigns",
    charts.tier_distribution: "campaigns",
    charts.worst_underperformers: "roas",
    charts.spend_vs_revenue: "total_spend",
    charts.breakeven_lines: "revenue_end",
    charts.roas_pivot: "avg_roas",
    charts.monthly_totals: "revenue",
    executive.executive_summary: "total_waste",
    executive.recommendations: None,
}
REPORTS = {report.__name__: report for report in SQL_REPORTS | ANALYSIS_REPORTS}


def publish_reports(
    master: DataFrame, reports: Mapping[Report, str | None], output_dir: str
) -> DataFrame:
    """Save each report, in its order, as a Parquet folder of one new version of ``output_dir``.

    Returns a manifest taken from the saved files: ``report``, ``row_count`` and ``control_total``.
    """
    spark = master.sparkSession

    def save(report: Report, folder: str) -> DataFrame:
        rows = report(master)
        path = f"{folder}/{report.__name__}"
        rows.write.parquet(path)
        control = reports[report]
        total = (
            or_zero(F.sum(F.col(control).cast("decimal(28,6)")))
            if control
            else F.lit(None)
        )
        saved = spark.read.schema(rows.schema).parquet(path)
        return saved.agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
            total.cast("double").alias("control_total"),
        )

    with VersionedFolder(spark, output_dir).new_version() as version:
        entries = run_concurrently(spark, partial(save, folder=version), reports)
    return reduce(DataFrame.unionByName, entries)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """One report of the pack that was published last."""
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).current()}/{name}")


def run_sql_pack(
    master: DataFrame, table: ReportingTable, output_dir: str
) -> DataFrame:
    """Load the master into the reporting table and publish the eight performance reports."""
    table.load(master)
    return publish_reports(table.read(), SQL_REPORTS, output_dir)


def _load_master(spark: SparkSession, location: str) -> DataFrame:
    master = materialize(read_master(spark, location))
    log.info("master: %d rows, %d columns", master.count(), len(master.columns))
    return master


def run_analysis_pack(
    spark: SparkSession, master_location: str, output_dir: str
) -> DataFrame:
    """Read a master once and publish the table behind every chart and printout."""
    return publish_reports(
        _load_master(spark, master_location), ANALYSIS_REPORTS, output_dir
    )


def run_all_packs(
    spark: SparkSession,
    master_location: str,
    output_dir: str,
    table_name: str = "campaign_master",
) -> DataFrame:
    """Read a master once and publish both packs, under ``sql`` and ``analysis``.

    Needs no raw source, so it suits a master that another tool wrote. Returns one manifest.
    """
    master = _load_master(spark, master_location)
    table = ReportingTable(spark, f"{output_dir}/table", table_name)
    manifests = {
        "sql": run_sql_pack(master, table, f"{output_dir}/sql"),
        "analysis": publish_reports(master, ANALYSIS_REPORTS, f"{output_dir}/analysis"),
    }
    named = (
        rows.select(F.lit(pack).alias("pack"), "*") for pack, rows in manifests.items()
    )
    return reduce(DataFrame.unionByName, named)


def run_report(spark: SparkSession, name: str, master_location: str) -> DataFrame:
    """One report of either pack, over all rows of the master as it is published now."""
    if name not in REPORTS:
        raise ValueError(
            f"no report is called {name!r}; there are {', '.join(REPORTS)}"
        )
    return REPORTS[name](read_master(spark, master_location))
