"""Data quality checks that run before the campaign master is published."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from adtally.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)


class ValidationError(ValueError):
    """Raised when rows fail a data quality check. ``report`` holds the failure details."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def is_out_of_range(rate: str) -> Column:
    """Return whether a rate is outside [0, 1]. A null rate yields null and is not a violation."""
    return F.expr(f"{rate} < 0 OR {rate} > 1")


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("copies"))


def duplicate_keys(df: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Null keys are treated as equal."""
    return _count_by_key(df, key).filter("copies > 1")


def report_duplicate_keys(
    df: DataFrame, output_dir: str, key: str = "campaign_id"
) -> DataFrame:
    """Write the duplicate keys and read them back. If any exist, log their count and location."""
    duplicates = duplicate_keys(df, key)
    table = SnapshotTable(df.sparkSession, output_dir, duplicates.schema)
    table.replace(duplicates)
    saved_duplicates = table.read()
    if duplicate_count := saved_duplicates.count():
        log.warning(
            "%d values of %s repeat; they are listed in %s",
            duplicate_count,
            key,
            table.current(),
        )
    return saved_duplicates


def require_primary_key(df: DataFrame, key: str = "campaign_id") -> None:
    """Raise ``ValidationError`` if the key column has null or duplicate values."""
    invalid_keys = _count_by_key(df, key).filter((F.col("copies") > 1) | F.isnull(key))
    if not invalid_keys.isEmpty():
        raise ValidationError(f"{key} must be unique and never null", invalid_keys)


def validation_report(master: DataFrame) -> DataFrame:
    """Run the six checks in one aggregation, returning ``check_name``, ``violations`` and ``status``.

    A null total is a violation, so a campaign that never ran fails the first two checks.
    """

    def count_null_or_negative(column: str) -> Column:
        return F.count_if(F.isnull(column) | (F.col(column) < 0))

    row_count = F.count("*")
    roas_is_numeric = isinstance(master.schema["roas"].dataType, FractionalType)
    violations = {
        "No negative spend": count_null_or_negative("total_spend"),
        "No negative revenue": count_null_or_negative("total_revenue"),
        "CTR between 0 and 1": F.count_if(is_out_of_range("ctr")),
        "CVR between 0 and 1": F.count_if(is_out_of_range("cvr")),
        "No duplicate campaigns": row_count - F.count_distinct(F.struct("campaign_id")),
        "ROAS is numeric": F.lit(0) if roas_is_numeric else row_count,
    }
    return (
        master.agg(*(count.alias(check) for check, count in violations.items()))
        .unpivot([], list(violations), "check_name", "violations")
        .withColumn(
            "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")
        )
    )


def validate_master(master: DataFrame) -> DataFrame:
    """Return the ``validation_report``, or raise ``ValidationError`` listing every failed check."""
    report = validation_report(master)
    failed_checks = report.filter("status = 'FAIL'").collect()
    if failed_checks:
        summary = ", ".join(
            f"{row.check_name} ({row.violations} rows)" for row in failed_checks
        )
        raise ValidationError(f"failed checks: {summary}", report)
    return report
