"""Typed tables for agency exports, with a quarantine table and a ledger of processed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.exports.parsing import SCHEMAS_BY_KIND, parse_lines
from adtally.functions.numeric import sum_money
from adtally.sources import schemas
from adtally.sources.versioned import VersionedFolder, read_parquet

# The amount column that the ledger sums for each export kind. A line has at most one of them.
_LEDGER_AMOUNT_COLUMNS = ("budget_usd", "spend_usd", "revenue_usd", "targeted_spend")

_LINEAGE_SCHEMA = schemas.make_schema(file_name=schemas.STRING, line_no=schemas.LONG)
_QUARANTINE_SCHEMA = schemas.make_schema(
    source_kind=schemas.STRING, reason=schemas.STRING, line_text=schemas.STRING
)
_LEDGER_SCHEMA = schemas.make_schema(
    file_name=schemas.STRING,
    source_kind=schemas.STRING,
    line_count=schemas.LONG,
    skipped_lines=schemas.LONG,
    rejected_lines=schemas.LONG,
    loaded_rows=schemas.LONG,
    loaded_usd=schemas.TOTAL,
    campaigns=schemas.LONG,
)


def _route_lines(parsed_df: DataFrame) -> DataFrame:
    is_rejected = F.isnotnull("reason")
    target_table = (
        F.when(~F.col("is_record"), "skipped")
        .when(is_rejected, "quarantine")
        .otherwise(F.col("source_kind"))
    )
    return parsed_df.withColumns(
        {"table": target_table, "line_text": F.when(is_rejected, F.col("line_text"))}
    )


def _build_ledger(routed_df: DataFrame) -> DataFrame:
    is_loaded = F.col("is_record") & F.isnull("reason")
    amount = F.coalesce(
        *(name for name in _LEDGER_AMOUNT_COLUMNS if name in routed_df.columns)
    )
    return routed_df.groupBy("file_name", "source_kind").agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("is_record")).alias("skipped_lines"),
        F.count("reason").alias("rejected_lines"),
        F.count_if(is_loaded).alias("loaded_rows"),
        sum_money(F.when(is_loaded, amount)).alias("loaded_usd"),
        F.count_distinct(F.when(is_loaded, F.col("campaign_id"))).alias("campaigns"),
    )


class ExportStore:
    """An append-only table per source kind. Each load commits rows, rejects and ledger together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._loads = VersionedFolder(spark, root)

    def load(self, lines_df: DataFrame, kind: str | None = None) -> None:
        """Load complete files, optionally of one kind, skipping those already in the ledger.

        The lines are parsed once, and a single write partitions them by target table.
        """
        ledger_df = self.ledger()
        routed_df = _route_lines(parse_lines(lines_df, kind, skipped_files=ledger_df))
        with self._loads.new_version("load") as path:
            routed_df.write.partitionBy("table").parquet(f"{path}/lines")
            written_df = self._spark.read.schema(routed_df.schema).parquet(
                f"{path}/lines"
            )
            ledger_df.unionByName(_build_ledger(written_df)).hint(
                "rebalance"
            ).write.parquet(f"{path}/ledger")

    def _read(self, subpath: str, schema: StructType) -> DataFrame:
        return read_parquet(self._spark, schema, self._loads.parts(subpath))

    def table(self, kind: str) -> DataFrame:
        """Return all typed rows of one source kind, with their file name and line number."""
        return self._read(
            f"lines/table={kind}",
            schemas.concat_schemas(_LINEAGE_SCHEMA, SCHEMAS_BY_KIND[kind]),
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their rejection reasons."""
        return self._read(
            "lines/table=quarantine",
            schemas.concat_schemas(_LINEAGE_SCHEMA, _QUARANTINE_SCHEMA),
        )

    def ledger(self) -> DataFrame:
        """Return per-file skipped, rejected and loaded counts, loaded USD and campaign count."""
        return read_parquet(
            self._spark, _LEDGER_SCHEMA, self._loads.parts("ledger", newest_only=True)
        )
