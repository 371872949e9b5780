"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are compared by length, then by prefix, then by SHA-256. Each stage considers only the
candidate groups from the previous one, so a text with no candidate duplicate is never normalized or
hashed in full. Candidates are selected at scan time with a Bloom filter, because joining them back
would shuffle the whole corpus. A false positive only costs an extra hash.

Texts are duplicates if they are identical after ASCII lowercasing; null equals the empty string.
Each duplicate group keeps exactly one row, the one with the largest ``doc_id``; nulls sort lowest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bloom import build_bloom_filter
from adtally.llm.texts import fold_case, text_or_empty
from adtally.operators.joins import join_lookup_table
from adtally.sources.scratch import materialize

PREFIX_CHARS = 128


def content_hash() -> Column:
    """Return the SHA-256 of the normalized text as lowercase hex."""
    return F.sha2(fold_case(text_or_empty()), 256)


def _is_duplicate_candidate(docs: DataFrame, prefix_chars: int) -> Column:
    """Return a predicate that matches every document sharing its length and prefix with another."""
    length = F.octet_length(text_or_empty())
    prefix_hash = F.xxhash64(
        length, fold_case(F.substring(text_or_empty(), 1, prefix_chars))
    )
    fingerprints = materialize(
        docs.select(F.xxhash64(length).alias("length"), prefix_hash.alias("prefix"))
    )
    max_groups = fingerprints.count() // 2

    def build_duplicate_filter(
        df: DataFrame, key_col: str
    ) -> Callable[[Column], Column]:
        duplicate_keys = df.groupBy(key_col).count().filter("count > 1").select(key_col)
        return build_bloom_filter(duplicate_keys, max_groups)

    same_length = fingerprints.filter(
        build_duplicate_filter(fingerprints, "length")(F.col("length"))
    )
    return build_duplicate_filter(same_length, "prefix")(prefix_hash)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Identical rows all count towards ``group_size``, and only one of them is ``kept``. Empty input
    returns no rows. ``extra_columns`` are computed from each document in the same scan. Text is
    never shuffled, and large duplicate groups are partially aggregated in the scan tasks.
    """
    rows = materialize(
        docs.select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("row_no")).alias(
                "rank"
            ),
            F.when(
                _is_duplicate_candidate(docs, prefix_chars), F.unhex(content_hash())
            ).alias("digest"),
            *(column.alias(f"extra_{name}") for name, column in extra_columns.items()),
        )
    )
    candidates = rows.filter(F.col("digest").isNotNull())
    duplicate_groups = (
        candidates.groupBy("digest")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    canonical = F.coalesce("winner", "rank")
    return (
        join_lookup_table(candidates, duplicate_groups, "digest")
        .unionByName(rows.filter(F.col("digest").isNull()), allowMissingColumns=True)
        .select(
            "rank.doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (canonical["row_no"] == F.col("rank.row_no")).alias("kept"),
            *(F.col(f"extra_{name}").alias(name) for name in extra_columns),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Only duplicate candidates are shuffled, one row per distinct text per task. Rows with the same
    id and text are tie-broken by a hash of all columns, so the result is deterministic.
    """
    is_candidate = _is_duplicate_candidate(docs, prefix_chars)
    rank = F.struct("row.doc_id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        docs.filter(is_candidate)
        .select(F.struct("*").alias("row"), content_hash().alias("digest"))
        .withColumn("rank", rank)
        .groupBy("digest")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))
