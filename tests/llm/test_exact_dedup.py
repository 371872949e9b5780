"""Test exact deduplication against a dict-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.llm import bloom
from adtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from adtally.llm.queries import exact_copies
from adtally.llm.statements import EXACT_COPIES_SQL
from tests.llm.corpus import documents, ascii_lower, edge_case_documents, generate_text
from tests.support.compare import (
    arrow_rows,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

LONG_TEXT = generate_text(1, 100)
ROWS = [
    *edge_case_documents(),
    *enumerate(
        [
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT.upper() + "A",
            "É",
            "é",
            "a b",
            "a  b",
            "b a",
        ]
    ),
    *((100 + i, "a third of all rows") for i in range(12)),
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return {
        text: sorted(ids, key=lambda i: (i is not None, i))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("filter_words", [1, bloom.MAX_WORDS])
def test_assigns_duplicate_groups_regardless_of_bloom_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    expected = [
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in groups().values()
        for rank, doc_id in enumerate(ids, 1)
    ]
    assert_same_rows(
        collect_rows(find_exact_duplicates(documents(spark, ROWS))), expected
    )


def test_dedup_keeps_largest_id_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(ids[-1], text) for text, ids in groups().items()]
    assert_same_rows(
        [(row[0], ascii_lower(row[1])) for row in collect_rows(deduped_df)], expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).select("id", F.xxhash64("id").alias("key"))
    might_contain = bloom.build_bloom_filter(
        hashes.filter("id < 20000").select("key"), 20_000
    )
    hit_counts = dict(
        collect_rows(
            hashes.filter(might_contain(F.col("key")))
            .groupBy(F.col("id") < 20_000)
            .count()
        )
    )
    assert hit_counts[True] == 20_000 and hit_counts[False] < 200


def test_exact_copies_matches_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_COPIES_SQL).to_arrow_table()
    result = exact_copies(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), arrow_rows(expected))
