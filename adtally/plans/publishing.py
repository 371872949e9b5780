"""Publish the master as CSV and read it back.

The output folder is a ``VersionedFolder``. Readers see the previous version until the new one is
fully written, and an interrupted run needs no cleanup.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.master import QUARANTINE_COLUMNS
from adtally.operators.validation import validate_master
from adtally.sources import schemas
from adtally.sources.csv_files import read_csv, read_written_csv, write_csv
from adtally.sources.filesystem import is_file
from adtally.sources.versioned import VersionedFolder

MASTER_FOLDER = "campaign_master.csv"
QUARANTINE_FOLDER = "quarantine.csv"

_QUARANTINE_SCHEMA = schemas.make_schema(
    **{name: schemas.MASTER[name].dataType for name in QUARANTINE_COLUMNS},
    reason=schemas.STRING,
)


def publish_master(
    master: DataFrame, output: VersionedFolder, quarantine_df: DataFrame | None = None
) -> DataFrame:
    """Validate the master, then publish it together with any quarantined records.

    Returns the validation report. A failed check raises ``ValidationError`` before any write.
    """
    report_df = validate_master(master)
    with output.new_version() as path:
        write_csv(master.select(schemas.MASTER.names), f"{path}/{MASTER_FOLDER}")
        if quarantine_df is not None:
            write_csv(quarantine_df, f"{path}/{QUARANTINE_FOLDER}")
    return report_df


def read_master(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published master from an output folder, using the master schema.

    ``location`` may also be an unversioned master written by another tool: a CSV file, or a
    ``.csv`` folder of part files. Its stored KPIs, flags and tiers are not recomputed.
    """
    output = VersionedFolder(spark, location)
    if is_file(spark, location) or (
        output.root.endswith(".csv") and not output.versions()
    ):
        return read_csv(spark, location, schemas.MASTER)
    version_dir = output.current()
    return read_written_csv(spark, f"{version_dir}/{MASTER_FOLDER}", schemas.MASTER)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the campaigns quarantined from the latest published master, with their reasons."""
    version_dir = VersionedFolder(spark, output_dir).current()
    return read_written_csv(
        spark, f"{version_dir}/{QUARANTINE_FOLDER}", _QUARANTINE_SCHEMA
    )
