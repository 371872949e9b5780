"""Read a folder of raw export files as numbered lines, without requiring one task per file."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from adtally.exports.parsing import SCHEMAS_BY_KIND
from adtally.sources import schemas
from adtally.sources.scratch import materialize

# The export kind comes from the file name suffix, as in agency/2025-03/ads.csv.
_FILE_KIND_PATTERN = rf"(?:\A|[^a-z])({'|'.join(SCHEMAS_BY_KIND)})\.csv\z"


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the unnumbered lines of all CSV files under a folder, as a batch or a stream."""
    text_df = reader.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines from ``scan_text`` and return them in the ``schemas.EXPORT_LINES`` schema.

    Each file block is read in order by one task, so its rows get consecutive ids. A line's number
    is its position in the block plus the line counts of the preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = materialize(
        text_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = lines_df.groupBy(block_keys).agg(
        (last_line_no - F.max("row_id")).alias("shift"),
        F.regexp_extract("file_name", _FILE_KIND_PATTERN, 1).alias("source_kind"),
    )
    numbered_df = lines_df.join(offsets_df, block_keys).withColumn(
        "line_no", F.col("row_id") + F.col("shift")
    )
    return numbered_df.select(schemas.EXPORT_LINES.names)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under a folder as numbered lines."""
    return number_lines(scan_text(spark.read, folder))
