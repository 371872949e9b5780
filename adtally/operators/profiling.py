"""Table profiling: row, column and null counts."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TableShape(NamedTuple):
    """The row and column counts of a table."""

    rows: int
    columns: int


def compute_shape(df: DataFrame) -> TableShape:
    """Eagerly compute a DataFrame's shape, reading every column to surface parse errors."""
    counts = df.agg(F.count("*"), *map(F.count, df.columns)).first()
    return TableShape(counts[0], len(df.columns))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column count and column names."""
    shapes = (
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            F.lit(",".join(table.columns)).alias("column_names"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, shapes)


def _profile_columns(name: str, table: DataFrame) -> DataFrame:
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(len(table.columns)).alias("column_count"),
            row_count.alias("row_count"),
            (row_count - F.count(column)).alias("null_count"),
        )
        for position, column in enumerate(table.columns, start=1)
    ]
    profile = table.agg(F.array(column_stats).alias("columns"))
    return profile.select(F.lit(name).alias("source_name"), F.inline("columns"))


def source_shapes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for each source and column. Reads each source once."""
    profiles = (_profile_columns(name, source) for name, source in sources.items())
    return reduce(DataFrame.unionByName, profiles)
