"""Strict readers and a lossless writer for CSV files with a header and an explicit schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from adtally.session import run_concurrently
from adtally.sources import schemas
from adtally.sources.filesystem import list_names

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

# File name suffix for each source. A matching name may also be a directory of part files.
SOURCE_FILE_SUFFIXES = {
    "campaigns": "campaigns.csv",
    "ad_performance": "ad_performance.csv",
    "daily_conversions": "conversions.csv",
    "audience_segments": "segments.csv",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark distinguishes a quoted empty string from an empty field only if nullValue is non-empty,
# so set it to a Unicode noncharacter.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": "\uffff"}

# Every file's header must match the schema, and every record must be well-formed.
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST", "columnPruning": False}

# RFC 4180 fields, quoted or unquoted. Possessive quantifiers avoid stack overflow on long fields.
QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
BARE_TEXT = '[^",]*+'
_FIELD_PATTERN = f'(?:"{QUOTED_TEXT}"|{BARE_TEXT})'
COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class SourceError(ValueError):
    """Raised when a source is missing or its header lacks a required column."""


def has_value(expr: str) -> Column:
    """Check that a string column, given by name or SQL expression, is not a null marker."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"NOT array_contains(array({markers}), {expr})")


def _needs_cast(field: StructField) -> bool:
    return not isinstance(field.dataType, StringType)


def _parse_column(field: StructField, date_format: str | None) -> Column:
    """Cast a string column to its schema type. Null markers become null; invalid values raise."""
    column = f"`{field.name}`"
    target_type = field.dataType.simpleString()
    if isinstance(field.dataType, DateType) and date_format:
        value = F.try_to_date(column, date_format)
    elif isinstance(field.dataType, DateType):
        # A plain cast would parse a bare number as a year and ignore text after the day.
        value = F.when(
            F.col(column).rlike(ISO_DATE_PATTERN), F.col(column).try_cast(target_type)
        )
    elif isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write integers as floats, e.g. 7 as 7.0.
        digits = f"if(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
        value = F.expr(f"try_cast({digits} AS {target_type})")
    else:
        value = F.expr(f"try_cast({column} AS {target_type})")
    parse_error = F.expr(f"raise_error('unreadable {field.name}: ' || {column})")
    return F.when(has_value(column), F.coalesce(value, parse_error))


def _strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**_READ_OPTIONS, **_STRICT_OPTIONS)


def _read_string_columns(
    spark: SparkSession, path: str | list[str], header: list[str]
) -> DataFrame:
    """Read all columns as strings, splitting files across tasks unless they have multiline records.

    A task that starts mid-file cannot tell whether it is inside a quoted field, so files with
    multiline records must be read from the start. A parallel scan of the raw lines detects them.
    """
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    partial_records = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(COMPLETE_RECORD_PATTERN)
    )
    # Safe to collect: bounded by the file listing Spark already built to plan the scan.
    multiline_files = [
        name for (name,) in partial_records.select(file_path).distinct().collect()
    ]
    string_schema = schemas.make_schema(**dict.fromkeys(header, schemas.STRING))
    splittable_df = _strict_reader(spark, string_schema).csv(path)
    if not multiline_files:
        return splittable_df
    multiline_df = (
        _strict_reader(spark, string_schema)
        .csv(path, multiLine=True)
        .filter(file_path.isin(multiline_files))
    )
    return splittable_df.filter(~file_path.isin(multiline_files)).union(multiline_df)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    date_format: str | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` by name from CSV files that share the same header.

    A missing file or column raises ``SourceError`` immediately; a malformed record or an invalid
    date or number fails the job that reads it. Strings are returned verbatim, including ``NA`` and
    quoted line breaks. Dates must be ``yyyy-MM-dd`` unless ``date_format`` gives a Spark pattern.
    """
    try:
        header = spark.read.csv(path, multiLine=True, **_READ_OPTIONS).columns
    except AnalysisException as error:
        raise SourceError(f"no readable CSV at {path}") from error
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise SourceError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    parsed_columns = {
        field.name: _parse_column(field, date_format)
        for field in schema
        if _needs_cast(field)
    }
    return (
        _read_string_columns(spark, path, header)
        .select(schema.names)
        .withColumns(parsed_columns)
    )


def read_source(
    spark: SparkSession, source_dir: str, name: str, **options
) -> DataFrame:
    """Read one of ``schemas.SOURCES`` from ``source_dir``, passing ``options`` to ``read_csv``."""
    suffix = SOURCE_FILE_SUFFIXES[name]
    entries = list_names(spark, source_dir)
    paths = [f"{source_dir}/{entry}" for entry in entries if entry.endswith(suffix)]
    if not paths:
        raise SourceError(f"{source_dir} holds no *{suffix}")
    return read_csv(spark, paths, schemas.SOURCES[name], **options)


def read_sources(
    spark: SparkSession, source_dir: str, **options
) -> dict[str, DataFrame]:
    """Read all four sources concurrently, passing ``options`` to ``read_csv``."""

    def read(name: str) -> tuple[str, DataFrame]:
        return name, read_source(spark, source_dir, name, **options)

    return dict(run_concurrently(spark, read, schemas.SOURCES))


def write_csv(frame: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a DataFrame losslessly to a new directory of CSV part files with headers.

    Rows per file are capped because each file is read by a single task. For a sorted DataFrame,
    reading the part files in name order preserves the row order.
    """
    frame.write.option("maxRecordsPerFile", rows_per_file).csv(path, **_DIALECT_OPTIONS)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Faster than ``read_csv``, but less lenient."""
    return _strict_reader(spark, schema).csv(path, multiLine=True)
