"""Run the jobs downstream of the master end to end on a warehouse folder.

Output goes to a scratch folder and catalog tables get unique names, so a trial run never modifies
published data.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import report_packs
from adtally.plans.publishing import publish_master, read_master
from adtally.plans.reporting_table import ReportingTable
from adtally.sources.scratch import create_scratch_folder
from adtally.sources.versioned import VersionedFolder
from adtally.warehouse import Warehouse


def _publish_to_scratch(spark: SparkSession, data_dir: str) -> str:
    output = VersionedFolder(spark, create_scratch_folder(spark, "master"))
    publish_master(Warehouse(spark, data_dir).full_master(), output)
    return output.root


def _create_scratch_table(spark: SparkSession) -> ReportingTable:
    name = f"campaign_master_{uuid4().hex}"
    return ReportingTable(spark, create_scratch_folder(spark, "reporting-table"), name)


def master_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse's master as CSV and read it back."""
    return read_master(spark, _publish_to_scratch(spark, data_dir))


def master_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master into a typed reporting table and return the table's rows."""
    table = _create_scratch_table(spark)
    table.load(Warehouse(spark, data_dir).full_master())
    return table.read()


def sql_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting table, save the eight performance reports and return their manifest."""
    master = Warehouse(spark, data_dir).full_master()
    return report_packs.run_sql_pack(
        master, _create_scratch_table(spark), create_scratch_folder(spark, "reports")
    )


def analysis_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master, save the thirteen analysis tables from it and return their manifest."""
    master_dir = _publish_to_scratch(spark, data_dir)
    return report_packs.run_analysis_pack(
        spark, master_dir, create_scratch_folder(spark, "analysis")
    )
