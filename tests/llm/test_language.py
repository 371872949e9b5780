"""Test language identification: held-out accuracy, error correction and edge cases."""

from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from adtally.llm.language import (
    build_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from adtally.llm.queries import predicted_languages, read_table
from tests.llm.corpus import SYLLABLES, documents, edge_case_documents, generate_text
from tests.support.compare import collect_rows

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS + edge_case_documents()))


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(
        collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    rows = predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert len(rows) == len(labels) and sum(row.rejected for row in rows) < 0.01 * len(
        rows
    )


def test_returns_one_prediction_per_edge_case_row(spark, model):
    docs = documents(spark, edge_case_documents())
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    predictions = {row.doc_id: row[1:] for row in rows}
    assert {predictions[doc_id] for doc_id in (9001, 9002, 9003, 9004)} == {
        ("und", 0, False, True)
    }
    assert predictions[9005][0] == "aa"
    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes and identified_df.count() == sum(
        not row.rejected for row in rows
    )


def test_predicts_dominant_language_and_flags_even_mix_as_ambiguous(spark, model):
    bilingual_rows = [
        (n, f"{generate_text(1, 400 - n, 'aa')} {generate_text(2, n, 'bb')}")
        for n in range(0, 401, 2)
    ]
    rows = (
        identify_languages(documents(spark, bilingual_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (rows[30].lang_pred, rows[-30].lang_pred) == ("aa", "bb")
    ambiguous_ids = [row.doc_id for row in rows if row.ambiguous]
    assert ambiguous_ids and 100 < min(ambiguous_ids) <= max(ambiguous_ids) < 300


def test_error_correction_tolerates_one_inverted_classifier(model):
    for bit in range(model.code.shape[1]):
        signs = np.where(np.arange(model.code.shape[1]) == bit, -1, 1)
        corrupted_model = replace(model, weights=model.weights * signs)
        assert all(
            corrupted_model.decode(generate_text(99, 20, lang))[0] == lang
            for lang in SYLLABLES
        )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 10), (60, 16)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance


def test_model_is_invariant_to_ids_row_order_and_duplicates(spark, model):
    rows = [
        (None, *row[1:]) for row in reversed(2 * TRAINING_ROWS + edge_case_documents())
    ]
    assert (fit_language_model(documents(spark, rows)).weights == model.weights).all()


@pytest.mark.parametrize("lang, answer", [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_accepts_text_with_letters_when_fewer_than_two_languages(spark, lang, answer):
    docs = documents(spark, [(1, "some words", lang)])
    assert collect_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, *answer, False, False)
    ]
