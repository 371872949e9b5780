"""Tokenize Arrow string columns with a tokenizer file, in batches of a fixed byte size.

Common tokenizers never merge across a word boundary. Text can be split at these safe boundaries
and the pieces encoded separately, yielding the same token ids as the full text. This bounds memory
usage for texts of any length and lets repeated pieces be encoded once and cached. Tokenizers with
no known safe boundary receive unsplit texts.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adtally.llm.tasks import lengths_to_offsets, byte_slices, run_bounds

BATCH_BYTES = 8 << 20

# Size limits for the piece cache that each Python worker keeps across batches.
_REMEMBERED_PIECES = 800_000
_CACHE_BYTES = 24 << 20

# The tokenizer needs about 100 bytes of memory per byte of text, so keep each call small.
_BYTES_PER_CALL = 1 << 17

# Normalizer and pre-tokenizer configs for which it is safe to split at the end of a word.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTABLE_CONFIGS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)

# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }"; appended fields override.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs between which text can be safely split."""
    steps = []
    for section, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[section]:
            steps += config[section].get(steps_key, [config[section]])
    added_tokens = config["added_tokens"]
    tokens_self_contained = all(
        re.fullmatch(r"<[!-~]*>", token["content"])
        and not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in added_tokens
    )
    is_safe = np.zeros((256, 256), bool)
    if steps in _SPLITTABLE_CONFIGS and tokens_self_contained:
        is_safe[ord("!") :, [*b" \t\n\r"]] = True
        is_safe[np.ix_([*ascii_letters.encode()], [*b'!"#$%&()*+,-./:;=?@[]_{}'])] = (
            True
        )
        for token in added_tokens:
            token_bytes = [*token["content"].encode()]
            is_safe[token_bytes[:-1], token_bytes[1:]] = False
    return is_safe.ravel()


class _JsonTokenizer:
    """Wrapper for a ``tokenizers`` file, with truncation, padding and special tokens disabled."""

    needs_leading_space = False

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.safe_cuts = _safe_split_table(json.loads(content))
        self._spelling = {}
        if self.safe_cuts.any():
            self._spelling = {
                ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
            }
            self._spelling[ord(" ")] = self._prepared(" a")[:-1]

    def _prepared(self, word: str) -> str:
        if self._tokenizer.normalizer is not None:
            word = self._tokenizer.normalizer.normalize_str(word)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        # Fast path: preprocessing a plain word is just a per-character mapping, so translate it and
        # call the model directly, which takes a third of the time.
        plain_matches = [
            self._spelling and _PLAIN_WORD.fullmatch(piece) for piece in pieces
        ]
        other_pieces = [
            piece
            for piece, is_plain in zip(pieces, plain_matches, strict=True)
            if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(other_pieces, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(piece.translate(self._spelling))]
                if is_plain
                else next(encodings).ids
            )
            for piece, is_plain in zip(pieces, plain_matches, strict=True)
        ]


def _respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Check that a model merges by rank, normalizes only spaces, and has no multi-word tokens."""
    token_ids = [*range(processor.vocab_size())]
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))
    test_text = f"  {characters}  "
    return (
        all(score.is_integer() for score in processor.get_score(token_ids))
        and processor.normalize(test_text) == f" {test_text}".replace(" ", _SPACE_MARK)
        and processor.piece_to_id(_SPACE_MARK) != processor.unk_id()
        and all(
            _SPACE_MARK not in token.lstrip(_SPACE_MARK)
            for token in processor.id_to_piece(token_ids)
        )
    )


class _SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model file that adds no BOS or EOS tokens."""

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._processor.vocab_size()
        self.needs_leading_space = _respects_word_boundaries(self._processor)
        is_safe = np.zeros((256, 256), bool)
        if self.needs_leading_space:
            # Disable the dummy prefix, or a space would be prepended per piece instead of per text.
            self._processor = SentencePieceProcessor(
                model_proto=content + _NO_DUMMY_PREFIX
            )
            is_safe[:, ord(" ")] = True
            is_safe[[ord(" "), _SPACE_MARK.encode()[-1]], ord(" ")] = False
        self.safe_cuts = is_safe.ravel()

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self._processor.encode(pieces, num_threads=1)


class Encoder:
    """Converts text columns to token ids or token counts. Null texts have no tokens."""

    def __init__(self, content: bytes, batch_bytes: int = BATCH_BYTES) -> None:
        is_json = content.lstrip().startswith(b"{")
        self._tokenizer = (
            _JsonTokenizer(content) if is_json else _SentencePieceTokenizer(content)
        )
        self._batch_bytes = batch_bytes
        self._id_type = (
            np.uint16 if self._tokenizer.vocabulary_size <= 1 << 16 else np.uint32
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions at which a piece may start."""
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_split = np.r_[True, self._tokenizer.safe_cuts[byte_pairs]]
        after_multibyte = np.flatnonzero(is_split[2:] & (data[1:-1] >= 0x80))
        is_split[after_multibyte[_WIDE_SPACE_BYTES[data[after_multibyte]]] + 2] = False
        return is_split

    def _learn(self, pieces: pa.Array) -> Iterator[pa.Array]:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(pieces).to_numpy())[:-1]
            // _BYTES_PER_CALL
        )
        for start, end in pairwise(run_bounds(chunk_ids)):
            texts = pieces[start:end].cast(pa.string()).to_numpy(zero_copy_only=False)
            token_ids = self._tokenizer.encode(texts.tolist())
            offsets = pa.array(lengths_to_offsets([*map(len, token_ids)]), pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, np.fromiter(chain(*token_ids), self._id_type)
            )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's row index in the ``_ids`` cache, encoding any cache misses first."""
        if len(self._pieces) > _REMEMBERED_PIECES or self._pieces.nbytes > _CACHE_BYTES:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            cumulative_bytes = np.cumsum(pc.binary_length(self._pieces).to_numpy())
            num_retained = min(
                _REMEMBERED_PIECES * 7 // 8,
                cumulative_bytes.searchsorted(_CACHE_BYTES // 2),
            )
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )
        dict_array = pieces.dictionary_encode()
        # Build the hash table on the batch's pieces; one on the cache would be several times larger.
        dict_indices = (
            pc.index_in(self._pieces, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.full(len(dict_array.dictionary), -1, np.int32)
        rows[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        if len(cache_misses := dict_array.dictionary.filter(rows < 0)):
            rows[rows < 0] = len(self._pieces) + np.arange(len(cache_misses))
            token_ids = pa.concat_arrays([self._ids, *self._learn(cache_misses)])
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, cache_misses]),
                token_ids,
            )
        return pa.array(rows).take(dict_array.indices)

    def _ids_between(self, rows: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Count the tokens in the pieces between each pair of consecutive bounds."""
        return np.diff(
            lengths_to_offsets(pc.list_value_length(self._ids).take(rows).to_numpy())[
                bounds
            ]
        )

    def _batches(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, for each batch, its pieces' row indices in ``_ids`` and its token count per text."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if self._tokenizer.needs_leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start, window_size = offsets[0], self._batch_bytes
        while start < offsets[-1]:
            window = data[start : min(start + window_size, offsets[-1])]
            text_ends = np.maximum(offsets - start, 0)
            is_split = np.r_[self._cuts(window), False]
            is_split[text_ends[text_ends <= len(window)]] = True
            splits = np.flatnonzero(is_split)
            if len(splits) == 1:
                window_size *= 2
                continue
            rows = self._look_up(byte_slices(window, splits))
            # Otherwise Arrow retains its hash table memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            yield rows, self._ids_between(
                rows, splits.searchsorted(np.minimum(text_ends, splits[-1]))
            )
            start = start + splits[-1]
            window_size = self._batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        return sum(
            (counts for _, counts in self._batches(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's length, with ``end_id`` after each text."""
        chunks = [
            np.empty(0, np.promote_types(self._id_type, np.min_scalar_type(end_id)))
        ]
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts in self._batches(texts):
            chunks.append(self._ids.take(rows).flatten().to_numpy())
            lengths += counts
        token_ids = np.concatenate(chunks)
        chunks.clear()
        return np.insert(token_ids, np.cumsum(lengths), end_id), lengths + 1


_worker_encoder = lru_cache(maxsize=1)(Encoder)


@dataclass(frozen=True)
class SharedEncoder:
    """A broadcast tokenizer file, so that executors do not need a local copy."""

    content: Broadcast
    batch_bytes: int

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
    ) -> "SharedEncoder":
        """Broadcast a ``.json`` or ``.model`` file; its size does not depend on the corpus."""
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()), batch_bytes)

    def get(self) -> Encoder:
        """Return this Python worker's encoder, which is cached across tasks."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _worker_encoder(self.content.value, self.batch_bytes)
