"""Expose the master as a typed catalog table for the standard reports and ad-hoc SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, VarcharType

from adtally.operators.validation import require_primary_key
from adtally.sources import schemas
from adtally.sources.versioned import VersionedFolder, read_parquet

_NARROWED_FIELDS = [
    field for field in schemas.REPORTING_TABLE if field != schemas.MASTER[field.name]
]
_COLUMN_DEFINITIONS = [
    f"{field.name} {field.dataType.simpleString()}" for field in schemas.REPORTING_TABLE
]
_CREATE_TABLE_SQL = f"""
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({", ".join(_COLUMN_DEFINITIONS)})
    USING parquet LOCATION :rows
"""


def _overflows_type(field: StructField) -> Column:
    if isinstance(field.dataType, VarcharType):
        return F.length(field.name) > field.dataType.length
    return F.isnotnull(field.name) & F.isnull(
        F.col(field.name).try_cast(field.dataType)
    )


def split_by_overflow(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the master into valid rows, cast to the table's types, and rows that overflow them.

    Rejected rows are not truncated; ``misfit_column`` names the first column that overflows.
    """
    overflow_col = F.coalesce(
        *(F.when(_overflows_type(field), field.name) for field in _NARROWED_FIELDS)
    )
    numeric_casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in _NARROWED_FIELDS
        if not isinstance(field.dataType, VarcharType)
    }
    projected_df = master.select(schemas.MASTER.names)
    valid_df = projected_df.filter(overflow_col.isNull()).withColumns(numeric_casts)
    return valid_df, projected_df.withColumn("misfit_column", overflow_col).filter(
        "misfit_column IS NOT NULL"
    )


class ReportingTable:
    """A catalog table with the columns of ``schemas.REPORTING_TABLE``, keyed by ``campaign_id``.

    Each load writes a new snapshot under ``root`` and then updates the table location, so running
    queries keep reading a complete snapshot.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = "campaign_master"
    ) -> None:
        self.name = name
        self._spark = spark
        self._snapshots = VersionedFolder(spark, root)

    def load(self, master: DataFrame) -> None:
        """Overwrite or create the table. A primary key violation raises ``ValidationError``."""
        require_primary_key(master)
        valid_df, rejected_df = split_by_overflow(master)
        with self._snapshots.new_version("load") as path:
            valid_df.write.parquet(f"{path}/rows")
            rejected_df.write.parquet(f"{path}/rejected")
        sql_args = {"name": self.name, "rows": f"{path}/rows"}
        self._spark.sql(_CREATE_TABLE_SQL, args=sql_args)
        self._spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :rows", args=sql_args
        )

    def read(self) -> DataFrame:
        """Return the loaded rows, equivalent to ``SELECT * FROM <name>``."""
        return self._spark.table(self.name)

    def rejected(self) -> DataFrame:
        """Return the master rows that the last load rejected for overflowing a column type."""
        schema = schemas.concat_schemas(
            schemas.MASTER, schemas.make_schema(misfit_column=schemas.STRING)
        )
        return read_parquet(
            self._spark, schema, [f"{self._snapshots.current()}/rejected"]
        )
