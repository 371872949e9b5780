"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.linking import connected_components, link_within_groups
from adtally.llm.minhash import MinHash
from adtally.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    filter_candidates,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    near_duplicate_groups,
    edge_case_documents,
    generate_text,
    shingles_of,
)
from tests.support.compare import assert_same_rows, collect_rows


def build_corpus():
    base_words = generate_text(1, 900).split()
    shared_suffix = generate_text(2, 60)
    texts = [
        replace_random_words(generate_text(0, 150), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [" ".join(base_words[start : start + 200]) for start in range(0, 700, 12)]
    texts += [
        f"{generate_text(seed, 10 + seed % 30)} {shared_suffix}"
        for seed in range(100, 160)
    ]
    # Pairs sharing 17/20 and 16/20 shingles, exactly at the 0.85 and 0.8 thresholds.
    texts += [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 24),
        generate_text(4, 20),
    ]
    texts += [
        "Two  Words",
        "two\twords",
        "É a",
        "é a",
        replace_random_words(generate_text(9005, 60_000), 0, 100),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *(row[:2] for row in edge_case_documents())]


def expected_rows(rows, threshold_pct):
    groups = near_duplicate_groups([text for _, text in rows], threshold_pct)
    for index, ((doc_id, text), group) in enumerate(zip(rows, groups, strict=True)):
        canonical_index = min(
            group | {rows.index(rows[index])}, key=lambda i: (rows[i][0] or 0, i)
        )
        yield doc_id, len(shingles_of(text)), rows[canonical_index][
            0
        ], index == canonical_index


@pytest.mark.parametrize("block_rows", [8, 512])
def test_components_match_brute_force_at_any_block_size(
    spark, as_on_a_cluster, block_rows
):
    rows = build_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85), block_rows
    )
    assert_same_rows(collect_rows(result_df), expected_rows(rows, 85))


def test_dedup_keeps_one_row_per_component(spark):
    rows = build_corpus()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [row[:2] for row in expected_rows(rows, 80) if row[3]]
    assert_same_rows(
        [(row[0], len(shingles_of(row[1]))) for row in collect_rows(deduped_df)],
        expected,
    )


def test_candidate_filter_prunes_templated_texts_and_keeps_near_duplicates(spark):
    templated_texts = [
        f"{generate_text(5, 100)} {generate_text(seed, 12, 'bb')} no{seed}"
        for seed in range(200)
    ]
    near_duplicates = [templated_texts[0] + " again"]
    # A subset pair and a partial-overlap pair, each sharing 17/20 shingles: exactly at the threshold.
    boundary_pairs = [generate_text(3, 24), generate_text(3, 21)], [
        f"{generate_text(4, 21)} a b",
        f"{generate_text(4, 21)} c",
    ]
    groups = [templated_texts + near_duplicates, *boundary_pairs]
    grouped_texts = [
        (group, text) for group, texts in enumerate(groups) for text in texts
    ]
    nodes_df = spark.createDataFrame(
        [
            (node, group, len(shingles_of(t)), t.encode())
            for node, (group, t) in enumerate(grouped_texts)
        ],
        "node bigint, group bigint, n_shingles bigint, payload binary",
    )
    members_df = nodes_df.drop("payload")
    texts_df = nodes_df.select("node", "payload")
    candidates = {
        row.node
        for row in filter_candidates(members_df, texts_df, MinHash(0.85)).collect()
    }
    components = near_duplicate_groups([text for _, text in grouped_texts], 85)
    assert candidates == {
        node for node, component in enumerate(components) if len(component) > 1
    }
    assert candidates == {0, *range(200, 205)}


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash, errors = MinHash(bits=bits), []
    for seed in range(200):
        texts = [
            generate_text(seed, 120),
            replace_random_words(generate_text(seed, 120), seed, seed % 20),
        ]
        a, b = map(shingles_of, texts)
        signatures = minhash.sign(pa.array(texts, pa.binary()))["signature"].to_pylist()
        left, right = (
            np.unpackbits(np.frombuffer(signature, np.uint8))
            for signature in signatures
        )
        num_mismatches = (left != right).reshape(bits, minhash.minima).any(axis=0).sum()
        errors.append(minhash.estimate(num_mismatches) - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.06


def test_connected_components_merges_chain_and_star_graphs_across_pools(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 160)),
    ]
    edges_df = spark.createDataFrame(edges, "node bigint, component bigint")
    expected = {node: 0 for node in range(1, 40)} | {
        node: 100 for node in [*range(101, 160), 500]
    }
    assert dict(collect_rows(connected_components(edges_df, pool_links=30))) == expected


def test_finds_sparse_edges_across_blocks_of_split_group(spark):
    def match_equal_payloads(payloads, bounds):
        values = payloads.to_numpy()
        tile_ids = np.repeat(bounds[1:], np.diff(bounds))
        assert np.diff(bounds).max() < 60
        yield np.nonzero((values[:, None] == values) & (tile_ids[:, None] == tile_ids))

    nodes_df = spark.range(200).selectExpr(
        "0 AS group",
        "id AS node",
        "1 AS weight",
        "if(id < 100, id % 50, 100) AS payload",
    )
    components_df = link_within_groups(
        nodes_df.drop("payload"),
        nodes_df.select("node", "payload"),
        match_equal_payloads,
        capacity=12,
    )
    expected = {node: node - 50 for node in range(50, 100)} | dict.fromkeys(
        range(101, 200), 100
    )
    assert dict(collect_rows(components_df)) == expected
