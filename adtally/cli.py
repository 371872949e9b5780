"""Command-line entry point: ``python -m adtally <command> ...``, or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from adtally.catalog import QUERIES
from adtally.changes.queries import master_month_end_backfill
from adtally.exports.onboarding import onboard_exports
from adtally.exports.text_files import read_export_lines
from adtally.operators.validation import ValidationError
from adtally.plans import report_packs
from adtally.plans.master_runs import MasterRunManager
from adtally.plans.publishing import read_master
from adtally.plans.reporting_table import ReportingTable
from adtally.session import build_session
from adtally.sources.csv_files import SourceError, read_sources
from adtally.sources.scratch import materialize
from adtally.streaming.alerts import BudgetAlertJob
from adtally.streaming.change_log import CampaignChangeLogJob
from adtally.streaming.ingest import AdDeduplicationJob, ExportIngestJob
from adtally.streaming.job import read_feed
from adtally.streaming.totals import (
    WeeklyChannelTotalsJob,
    LiveCampaignKpiJob,
    SpendRevenueMatchJob,
)
from adtally.warehouse import Warehouse

log = logging.getLogger("adtally")

# Each streaming job's class and its input warehouse tables, in argument order.
_STREAMS = {
    "ad-dedup": (AdDeduplicationJob, ["ad_performance"]),
    "campaign-kpis": (LiveCampaignKpiJob, ["ad_performance", "daily_conversions"]),
    "channel-weeks": (WeeklyChannelTotalsJob, ["ad_performance", "campaigns"]),
    "spend-revenue": (SpendRevenueMatchJob, ["ad_performance", "daily_conversions"]),
    "budget-alerts": (BudgetAlertJob, ["ad_performance", "campaigns"]),
    "campaign-changes": (CampaignChangeLogJob, ["campaign_edits", "campaigns"]),
}


def _master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the campaign master from the four CSV sources and publish it."""
    run_manager = MasterRunManager(spark, args.output_dir)
    sources = read_sources(spark, args.source_dir, date_format=args.date_format)
    run_manager.run(args.run_name, sources, args.strict)
    log.info("the current master is at %s", run_manager.address)


def _sql_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the published master into a typed table and save the eight performance reports."""
    table = ReportingTable(spark, f"{args.output_dir}/table", args.table)
    master_df = materialize(read_master(spark, args.master))
    report_packs.run_sql_pack(master_df, table, args.output_dir).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement with the published master registered as the campaign_master view."""
    read_master(spark, args.master).createOrReplaceTempView("campaign_master")
    _write_or_show(spark.sql(args.statement), args.output)


def _analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the thirteen analysis tables of the published master."""
    report_packs.run_analysis_pack(spark, args.master, args.output_dir).show(
        truncate=False
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save all 21 reports of a published master, or of a plain master CSV."""
    manifest_df = report_packs.run_all_packs(
        spark, args.master, args.output_dir, args.table
    )
    manifest_df.show(len(report_packs.REPORTS), truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report on a published master, or on a plain master CSV."""
    _write_or_show(report_packs.run_report(spark, args.name, args.master), args.output)


def _onboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one master from the four CSV sources and a folder of raw agency files."""
    lines_df = read_export_lines(spark, args.export_dir)
    onboard_exports(
        read_sources(spark, args.source_dir), lines_df, args.output_dir
    ).show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill month-end snapshots of the master."""
    history_df = master_month_end_backfill(
        spark, args.data_dir, args.output_dir, args.month
    )
    history_df.groupBy("month").count().orderBy("month", ascending=False).show()


def _exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load raw agency CSV files from a folder into typed tables."""
    job = ExportIngestJob(spark, args.output_dir, args.interval)
    job.watch(args.export_dir).awaitTermination()
    job.store.ledger().groupBy("source_kind").sum(
        "loaded_rows", "rejected_lines"
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a streaming job on a warehouse whose feeds are folders of Parquet files."""
    job_class, tables = _STREAMS[args.job]
    input_dfs = [
        (
            Warehouse(spark, args.data_dir).unambiguous_campaigns()
            if table == "campaigns"
            else read_feed(spark, f"{args.data_dir}/{table}.parquet", table)
        )
        for table in tables
    ]
    job = job_class(
        spark, args.output_dir, args.interval, keep_versions=args.keep_versions
    )
    job.start(*input_dfs).awaitTermination()
    if args.flush and isinstance(job, BudgetAlertJob):
        job.flush(input_dfs[-1])


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a warehouse folder, and save the result or show its first rows."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally", description="Marketing KPIs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    master = add_command("master", _master, "source_dir", "output_dir")
    master.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    master.add_argument(
        "--date-format", help="a Spark pattern for dates not in ISO form"
    )
    master.add_argument(
        "--run-name", default="run", help="this run's name in the log of checks"
    )
    for name, handler in (("sql-reports", _sql_reports), ("reports", _reports)):
        subparser = add_command(name, handler, "master", "output_dir")
        subparser.add_argument(
            "--table", default="campaign_master", help="the catalog table to load"
        )
    add_command("analysis", _analysis, "master", "output_dir")
    report = add_command("report", _report, "master")
    report.add_argument("name", choices=report_packs.REPORTS)
    add_command("onboard", _onboard, "source_dir", "export_dir", "output_dir")
    backfill = add_command("backfill", _backfill, "data_dir", "output_dir")
    backfill.add_argument("--month", help="rebuild only this month: 2025-03")
    exports = add_command("exports", _exports, "export_dir", "output_dir")
    stream = add_command("stream", _stream, "data_dir", "output_dir")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--keep-versions", type=int, help="remove this run's older versions"
    )
    stream.add_argument(
        "--flush", action="store_true", help="raise pending alerts at the end"
    )
    for subparser in (exports, stream):
        subparser.add_argument(
            "--interval", help="keep running and look this often: '1 minute'"
        )
    query = add_command("query", _query, "data_dir")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    for subparser in (query, report, add_command("sql", _sql, "master", "statement")):
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    subparsers.add_parser("list", help="Name and describe every query.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an input is unusable or validation fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        FileNotFoundError,
        SourceError,
        SparkRuntimeException,
        ValidationError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
