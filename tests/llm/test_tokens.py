"""Test piecewise encoding, token counts and token shards against whole-text encoding."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adtally.llm import encoding
from adtally.llm.encoding import Encoder, tokenizer_path
from adtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from adtally.llm.token_counts import count_tokens
from adtally.llm.token_shards import TokenShards
from adtally.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    reference_token_ids,
)
from tests.support.compare import assert_same_rows, collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Synthetic fragments that, when concatenated, cover every kind of token boundary.
TEXT_FRAGMENTS = [
    *"a The ÉTÉ ÿ ß İ ΟΣ 漢字 😀 's 'LL ' . ,. !? - _ 12 ½ ×".split(),
    *"<|endoftext|> <|startoftext|> <| </s> \N{LOWER ONE EIGHTH BLOCK}".split(),
    *(chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "=\N{COMBINING LONG SOLIDUS OVERLAY}",
        "\0",
        "\r\n",
    ),
    *[" "] * 20,
]


def edge_case_texts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    return [None, *texts, "x" * 5000, generate_text(0, 2000, "cc"), "", None]


@pytest.mark.parametrize("batch_bytes", [200, encoding.BATCH_BYTES])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_whole_text_encoding(monkeypatch, name, batch_bytes):
    monkeypatch.setattr(encoding, "_REMEMBERED_PIECES", 300)
    texts = edge_case_texts()
    expected = [reference_token_ids(name, text) + [2] for text in texts]
    encoder = Encoder(Path(tokenizer_path(name)).read_bytes(), batch_bytes)
    column = pa.array(["cut off", *texts])[1:]
    ids, lengths = encoder.encode(column, 2)
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected
    assert (encoder.lengths(column) == lengths - 1).all()


def test_sentencepiece_encodes_by_word_and_matches_whole_text_encoding(monkeypatch):
    texts = edge_case_texts()
    model = Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    expected = SentencePieceProcessor(model_proto=model).encode(
        [text or "" for text in texts]
    )
    original_encode = SentencePieceProcessor.encode
    seen_pieces = []

    def spy_encode(processor, pieces, **kwargs):
        seen_pieces.extend(pieces)
        return original_encode(processor, pieces, **kwargs)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    ids, lengths = Encoder(model, 500).encode(pa.array(["cut off", *texts])[1:], 2)
    assert [
        part[:-1].tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected
    assert max(seen_pieces, key=len) == " " + "x" * 5000


def test_falls_back_to_whole_text_encoding_without_known_safe_boundaries():
    texts = [text or "" for text in edge_case_texts()]
    remove_extra_whitespaces = b"\x1a\x02\x20\x01"
    model = (
        Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
        + remove_extra_whitespaces
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert Encoder(model, 500).lengths(pa.array(texts)).tolist() == [
        *map(len, expected)
    ]
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_bytes = json.dumps(config).encode()
    expected = Tokenizer.from_buffer(config_bytes).encode_batch(texts)
    assert Encoder(config_bytes, 500).lengths(pa.array(texts)).tolist() == [
        *map(len, expected)
    ]


def test_counts_tokens_for_every_row(spark):
    rows = edge_case_documents()
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER), batch_bytes=4096
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(collect_rows(counts_df), expected)


@pytest.mark.parametrize(
    "length, symbols", [(1, 1), (64, 2), (999, 256), (200_000, 90_000)]
)
def test_wavelet_matrix_queries_match_source_array(length, symbols):
    ids = np.random.default_rng(0).integers(5, 5 + symbols, length)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all() and (
        matrix.access(np.arange(length)) == ids
    ).all()
    for token_id in [0, *ids[:20]]:
        assert matrix.count(token_id) == (ids == token_id).sum()
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )


def test_shards_round_trip_corpus_and_support_token_search(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        *edge_case_documents(),
        *((n * 7 % 50, generate_text(n, 40 + n)) for n in range(50)),
    ]
    shards = TokenShards(spark, str(tmp_path))
    shards.write(
        documents(spark, rows), tokenizer_path(WORD_TOKENIZER), 2, shard_tokens=1000
    )
    assert len([*tmp_path.glob("shards/*.parquet")]) == shards.manifest().count() > 8
    stream, doc_offsets, actual_docs = [], [], []
    for doc_id, start, n_tokens, token_bytes in collect_rows(
        shards.documents().orderBy("start")
    ):
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert (start, n_tokens) == (len(stream), len(ids))
        stream, actual_docs = stream + ids, [*actual_docs, (doc_id, ids)]
        doc_offsets += [(doc_id, offset) for offset in range(n_tokens)]
    assert_same_rows(
        actual_docs,
        [(row[0], reference_token_ids(WORD_TOKENIZER, row[1]) + [2]) for row in rows],
    )
    assert actual_docs == sorted(
        actual_docs, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    tokens = [
        (position, token, *doc_offsets[position])
        for position, token in enumerate(stream)
    ]
    assert_same_rows(collect_rows(shards.tokens_between(900, 3100)), tokens[900:3100])
    assert shards.tokens_between(len(stream), len(stream) + 5).isEmpty()
    assert_same_rows(
        collect_rows(shards.occurrences(2)), [row for row in tokens if row[1] == 2]
    )
    query_ids = [2, stream[20], 49_000]
    assert dict(collect_rows(shards.counts(query_ids))) == {
        token: stream.count(token) for token in query_ids
    }
