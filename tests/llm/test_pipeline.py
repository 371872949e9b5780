"""Test the five-stage pipeline end to end, and every query on empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from adtally.llm import queries
from adtally.llm.__main__ import main
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    table,
    reference_token_ids,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    langs = [*SYLLABLES]
    clean_rows = [
        (n, generate_text(n, 300, langs[n % 4]), langs[n % 4]) for n in range(40)
    ]
    duplicate_rows = [
        (50, clean_rows[0][1].upper(), "aa"),
        (51, replace_random_words(clean_rows[1][1], 0, 2), "bb"),
    ]
    rows = clean_rows + duplicate_rows + [row[:3] for row in edge_case_documents()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert set(copy_counts) - {-5} == {*range(1, 40), 50, 9005, 9006, None}
    assert {copy_counts[n] for n in range(1, 40)} <= {1, 2}
    for doc_id, text, _ in clean_rows[1:]:
        doc_pieces = dict(
            sorted((row.piece, row.ids) for row in pieces if row.doc_id == doc_id)
        )
        ids = np.frombuffer(b"".join(doc_pieces.values()), "<u4").tolist()
        assert ids == reference_token_ids(queries.BYTE_TOKENIZER, text) + [
            queries.END_ID
        ]
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == queries.SEQUENCE_TOKENS


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, df in {
        "documents": documents(spark, []),
        "pages": table(spark, [], "page_id bigint, url string, html string"),
        "embeddings": table(spark, [], "vec_id bigint, embedding array<float>"),
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs = [corpus_pipeline.run, *queries.QUERIES.values()]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


def test_cli_writes_checksums_of_stored_tokens(spark, sample_dir, tmp_path):
    main(["stored_tokens", sample_dir, str(tmp_path / "out")])
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*reference_token_ids(queries.WORD_TOKENIZER, doc["text"]), queries.END_ID],
            "<u4",
        )
        expected.append((doc["doc_id"], offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == expected
