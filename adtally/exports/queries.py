"""Queries that run each export job on the ``export_lines`` table of a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from adtally.exports import parsing
from adtally.exports.onboarding import onboard_exports
from adtally.exports.store import ExportStore
from adtally.sources import schemas
from adtally.sources.scratch import create_scratch_folder
from adtally.warehouse import Warehouse


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid export lines with their rejection reasons."""
    return parsing.rejected_lines(Warehouse(spark, data_dir).table("export_lines"))


def campaign_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the campaign exports as typed rows."""
    return parsing.typed_rows(
        Warehouse(spark, data_dir).table("export_lines"), "campaigns"
    )


def export_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exports into ``output_dir``, or a scratch folder, and return the file ledger."""
    store = ExportStore(spark, output_dir or create_scratch_folder(spark, "exports"))
    store.load(Warehouse(spark, data_dir).table("export_lines"))
    return store.ledger()


def agency_export_onboarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one master from the sources and exports, and report the exports' contribution."""
    warehouse = Warehouse(spark, data_dir)
    sources = {name: warehouse.table(name) for name in schemas.SOURCES}
    output_dir = output_dir or create_scratch_folder(spark, "onboarding")
    return onboard_exports(sources, warehouse.table("export_lines"), output_dir)
