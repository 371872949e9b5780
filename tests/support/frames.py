"""Build small test tables from partial rows and column defaults. All values are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import partialmethod
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType

from adtally.operators import rollup
from adtally.sources import schemas

_SCHEMAS = {
    **schemas.TABLES,
    "master": schemas.MASTER,
    "daily_totals": schemas.make_schema(
        campaign_id=schemas.STRING,
        date=schemas.DATE,
        **dict.fromkeys(rollup.METRIC_COLUMNS, schemas.LONG),
    ),
}

# Defaults for columns that a row omits; columns not listed here default to 0.
_DEFAULTS = {
    "campaign_id": "A",
    "campaign_name": "Spring sale",
    "channel": "Email",
    "campaign_type": "Upsell",
    "region": "North",
    "start_date": "2025-01-01",
    "end_date": "2025-01-31",
    "duration_days": 30,
    "budget_usd": 1000,
    "date": "2025-01-01",
    "received_at": "2025-01-02",
    "edited_at": "2025-01-10",
    "restated_at": "2025-02-01",
    "impressions": 1000,
    "clicks": 50,
    "spend_usd": 200,
    "conversions": 5,
    "revenue_usd": 300,
    "avg_order_value": 60,
    "segment": "Regulars",
    "targeted_spend": 100,
    "is_deleted": False,
    "total_spend": 100,
    "total_revenue": 200,
    "ctr": 0.05,
    "cvr": 0.1,
    "roas": 2.0,
    "flag_low_ctr": False,
    "flag_low_cvr": False,
    "flag_low_roas": False,
    "performance_tier": "Good",
}


def _coerce(value, data_type: DataType):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with defaults."""
    schema = _SCHEMAS[name]
    records = []
    for row in rows:
        assert set(row) <= set(
            schema.names
        ), f"{name} has no {set(row) - set(schema.names)}"
        values = _DEFAULTS | row
        records.append(
            {f.name: _coerce(values.get(f.name, 0), f.dataType) for f in schema}
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows of the named table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def write_warehouse(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a warehouse directory; omitted tables are written empty."""
    for name in schemas.TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def export_file(file_name: str, kind: str, *lines: str | None) -> list[dict]:
    """Build the ``export_lines`` rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "source_kind": kind,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


class DataFrameBuilder:
    """Builds a DataFrame for each table from partial rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def table(self, name: str, *rows: dict) -> DataFrame:
        return self._spark.createDataFrame(arrow_table(name, rows), _SCHEMAS[name])

    campaigns = partialmethod(table, "campaigns")
    ads = partialmethod(table, "ad_performance")
    conversions = partialmethod(table, "daily_conversions")
    segments = partialmethod(table, "audience_segments")
    edits = partialmethod(table, "campaign_edits")
    restatements = partialmethod(table, "ad_restatements")
    lines = partialmethod(table, "export_lines")
    daily_totals = partialmethod(table, "daily_totals")

    def master(self, *rows: dict) -> DataFrame:
        """Build a master DataFrame; ``campaign_id`` defaults to C000, C001, ... by row index."""
        rows_with_ids = (
            {"campaign_id": f"C{index:03d}"} | row for index, row in enumerate(rows)
        )
        return self.table("master", *rows_with_ids)
