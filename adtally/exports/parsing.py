"""Line-by-line validation and parsing of agency exports.

Unlike the job's own sources, these files each have their own column order and are expected to
contain malformed lines, which must be reported individually without failing the load. A record is
one line, so a file of any size can be split across tasks; only its header needs a lookup join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from adtally.operators.joins import join_lookup_table
from adtally.sources import schemas
from adtally.sources.csv_files import (
    BARE_TEXT,
    ISO_DATE_PATTERN,
    QUOTED_TEXT,
    COMPLETE_RECORD_PATTERN,
    has_value,
)

SCHEMAS_BY_KIND = {
    "campaigns": schemas.CAMPAIGNS,
    "ads": schemas.ADS,
    "conversions": schemas.CONVERSIONS,
    "segments": schemas.SEGMENTS,
}

_NEXT_FIELD_PATTERN = f',"?+((?<="){QUOTED_TEXT}|{BARE_TEXT})'

# Validation patterns for dates, counts and amounts.
_TYPE_PATTERNS = {
    schemas.DATE: ISO_DATE_PATTERN,
    schemas.LONG: r"\A-?[0-9]{1,15}(?:\.0)?\z",
    schemas.AMOUNT: r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z",
}


def _line_content() -> Column:
    text = F.col("line_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _is_record() -> Column:
    return (
        (F.col("line_no") != 1)
        & F.isnotnull("line_text")
        & ~F.col("line_text").isin("", "\r")
    )


def _parse_headers(
    lines_df: DataFrame, kinds: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return, per file, the export kind matching its header and the index of each column."""
    header_names = F.split(F.regexp_replace(_line_content(), "\\A\ufeff", ""), ",")
    kind_matches = (
        F.when(
            F.sort_array("names") == F.lit(sorted(SCHEMAS_BY_KIND[kind].names)), kind
        )
        for kind in kinds
    )
    return (
        lines_df.filter("line_no = 1")
        .withColumn("names", header_names)
        .select(
            "file_name",
            F.coalesce(*kind_matches).alias("header_kind"),
            *(
                F.expr(f"int(array_position(names, '{name}')) - 1 AS {name}_at")
                for name in columns
            ),
        )
    )


def _fields() -> Column:
    """Split a line into fields without their enclosing quotes; null if the quoting is malformed."""
    text = F.col("content")
    unquoted = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_NEXT_FIELD_PATTERN)
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(COMPLETE_RECORD_PATTERN), unquoted
    )


def _field_text(column: str) -> Column:
    field_expr = f"get(fields, {column}_at)"
    return F.when(has_value(field_expr), F.expr(field_expr))


def _cast_field(column: str, data_type: DataType) -> Column:
    """Cast a field to its declared type; null if the text is invalid for that type."""
    text = F.col(f"{column}_text")
    if data_type not in _TYPE_PATTERNS:
        return F.replace(text, F.lit('""'), F.lit('"'))
    cast_input = F.substring_index(text, ".", 1) if data_type == schemas.LONG else text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), cast_input.try_cast(data_type))


def _with_columns_no_inline(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but the optimizer cannot inline the expressions into later filters."""
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def _rejection_reason(
    kinds: Sequence[str], column_types: dict[str, DataType]
) -> Column:
    def any_cast_failed(*target_types: DataType) -> Column:
        names = (
            name
            for name, data_type in column_types.items()
            if data_type in target_types
        )
        return reduce(
            or_, (F.isnull(n) & F.isnotnull(f"{n}_text") for n in names), F.lit(False)
        )

    source_kind = F.col("source_kind")
    expected_field_count = F.coalesce(
        *(F.when(source_kind == kind, len(SCHEMAS_BY_KIND[kind])) for kind in kinds)
    )
    return (
        F.when(~source_kind.eqNullSafe(F.col("header_kind")), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(expected_field_count), "bad_shape")
        .when(any_cast_failed(schemas.DATE), "bad_date")
        .when(any_cast_failed(schemas.LONG, schemas.AMOUNT), "bad_number")
    )


def parse_lines(
    lines_df: DataFrame, kind: str | None = None, skipped_files: DataFrame | None = None
) -> DataFrame:
    """Parse and validate all lines, or those of one export kind, in a single pass.

    Adds ``is_record``, false for headers and blank lines; ``reason``, a record's first validation
    error or null; and the typed columns of each kind, which are meaningful only for valid records.
    Lines whose ``file_name`` is in ``skipped_files`` are excluded.
    """
    kinds = [kind] if kind else list(SCHEMAS_BY_KIND)
    column_types = {
        field.name: field.dataType for name in kinds for field in SCHEMAS_BY_KIND[name]
    }
    filtered_df = lines_df.filter(F.col("source_kind") == kind) if kind else lines_df
    headers_df = _parse_headers(lines_df, kinds, list(column_types))
    if skipped_files is None:
        df = join_lookup_table(filtered_df, headers_df, "file_name")
    else:
        # Joining the lines on file_name twice would keep Spark from splitting a skewed partition.
        skip_flags_df = skipped_files.select("file_name", F.lit(True).alias("skipped"))
        headers_df = headers_df.join(skip_flags_df, "file_name", "full")
        df = join_lookup_table(filtered_df, headers_df, "file_name").filter(
            "skipped IS NULL"
        )
    df = df.withColumns({"is_record": _is_record(), "content": _line_content()})
    df = _with_columns_no_inline(df, {"fields": _fields()})
    df = _with_columns_no_inline(
        df, {f"{name}_text": _field_text(name) for name in column_types}
    )
    df = _with_columns_no_inline(
        df,
        {
            name: _cast_field(name, data_type)
            for name, data_type in column_types.items()
        },
    )
    reason = F.when(F.col("is_record"), _rejection_reason(kinds, column_types))
    return df.select(
        *schemas.EXPORT_LINES.names, "is_record", reason.alias("reason"), *column_types
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection ``reason``."""
    rejected_df = parse_lines(lines_df).filter("reason IS NOT NULL")
    return rejected_df.select(
        "file_name", "line_no", "source_kind", "reason", "line_text"
    )


def typed_rows(lines_df: DataFrame, kind: str) -> DataFrame:
    """Return the valid lines of one kind as typed, uncleaned rows with lineage columns."""
    valid_df = parse_lines(lines_df, kind).filter("is_record AND reason IS NULL")
    return valid_df.select("file_name", "line_no", *SCHEMAS_BY_KIND[kind].names)
