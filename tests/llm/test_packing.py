"""Test document splitting, bin packing and sequence assembly."""

import random
from itertools import chain, combinations, permutations

import numpy as np
import pytest

from adtally.llm.bin_search import best_fit_decreasing, improve_packing
from adtally.llm.encoding import tokenizer_path
from adtally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from adtally.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    reference_token_ids,
)
from tests.support.compare import assert_same_rows


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert [sorted(items) for items in improve_packing(initial_bins, 10)] == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@pytest.mark.parametrize("seed", range(10))
def test_local_search_converges_to_local_optimum(seed):
    lengths = random.Random(seed).choices(range(1 + 3 * seed, 60), k=120)
    bins = improve_packing(best_fit_decreasing(lengths, 100), 100)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit_decreasing(lengths, 100))

    def subset_sums(items):
        return [
            sum(subset) for size in (0, 1, 2) for subset in combinations(items, size)
        ]

    for target_bin, source_bin in permutations(bins, 2):
        if sum(target_bin) >= sum(source_bin):
            free_space = 100 - sum(target_bin)
            assert not any(
                0 < a - b <= free_space
                for a in subset_sums(source_bin)
                for b in subset_sums(target_bin)
            )


def test_sequences_contain_each_piece_once_without_gaps(spark):
    rows = [
        *edge_case_documents(),
        *((n, generate_text(n, n % 40)) for n in range(300)),
        (300, " a" * 127),
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER), 2, capacity=64
    )
    packed_df = pack_pieces(pieces_df, 64, pool_pieces=150)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(BYTE_TOKENIZER, text) + [2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    sequence_lengths = [*map(len, sequences.values())]
    assert (
        sum(sequence_lengths) == sum(len(row[3]) for row in expected)
        and max(sequence_lengths) == 64
    )
    assert (
        len(sequence_lengths)
        <= len(best_fit_decreasing((len(row[3]) for row in expected), 64)) + 6
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length int"), 64)
