"""Run the master job, log each run's validation results and maintain a stable output path."""

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.validation import ValidationError
from adtally.plans.master_job import MasterRunResult, build_and_publish
from adtally.plans.publishing import MASTER_FOLDER, read_master
from adtally.sources import schemas
from adtally.sources.csv_files import write_csv
from adtally.sources.filesystem import exists, rename
from adtally.sources.versioned import VersionedFolder, read_parquet

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = schemas.make_schema(
    run_no=schemas.INT,
    run_name=schemas.STRING,
    check_name=schemas.STRING,
    violations=schemas.LONG,
    status=schemas.STRING,
    published=schemas.BOOLEAN,
)


class MasterRunManager:
    """Manage the master job runs that publish to one output folder.

    ``address`` is a stable path to the current master, stored as CSV part files with headers, for
    tools that are not version-aware. The new folder is fully written, then swapped in with two
    renames. Where renames are not atomic, as on object stores, only read it between runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._masters = VersionedFolder(spark, output_dir)
        self._runs = VersionedFolder(spark, f"{self._masters.root}/runs")
        self.address = f"{self._masters.root}/{MASTER_FOLDER}"

    def run(
        self, name: str, sources: Mapping[str, DataFrame], strict: bool = False
    ) -> MasterRunResult:
        """Run ``build_and_publish`` and log the results of its six validation checks.

        If a check fails, ``address`` is not updated and ``ValidationError`` is raised after logging.
        """
        try:
            result = build_and_publish(sources, self._masters, strict=strict)
        except ValidationError as error:
            self._record(name, error.report, published=False)
            raise
        self._update_address()
        self._record(name, result.checks, published=True)
        return result

    def _update_address(self) -> None:
        staging_path = f"{self._masters.current()}/incoming"
        write_csv(read_master(self._spark, self._masters.root), staging_path)
        if exists(self._spark, self.address):
            rename(
                self._spark,
                self.address,
                f"{self._masters.root}/_replaced/{uuid4().hex}",
            )
        rename(self._spark, staging_path, self.address)

    def _record(self, name: str, checks_df: DataFrame, published: bool) -> None:
        metadata = {
            "run_no": len(self._runs.versions()) + 1,
            "run_name": name,
            "published": published,
        }
        run_log_df = checks_df.withColumns(
            {column: F.lit(value) for column, value in metadata.items()}
        )
        with self._runs.new_version() as path:
            run_log_df.write.parquet(path)
        for check in read_parquet(self._spark, _RUN_LOG_SCHEMA, [path]).collect():
            log.info(
                "%s: %s (%d violations)",
                check.status,
                check.check_name,
                check.violations,
            )

    def history(self) -> DataFrame:
        """Return the run log: six check results per run, including failed runs."""
        return read_parquet(self._spark, _RUN_LOG_SCHEMA, self._runs.versions())
