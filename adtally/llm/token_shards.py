"""Storage for a tokenised corpus: one compressed file per shard, each holding a wavelet matrix.

The same file supports training (whole documents), random access and search, with no separate index.
A shard is a single-row, Zstandard-compressed Parquet file containing its document ids and lengths,
alphabet and bit planes. Files are committed by Spark's own writer, so any storage backend works and
task retries leave no orphaned files.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.encoding import Encoder, SharedEncoder
from adtally.llm.tasks import (
    Batches,
    lengths_to_offsets,
    byte_slices,
    map_batches,
    run_bounds,
    ship_library,
)
from adtally.llm.texts import document_key, text_or_empty
from adtally.llm.wavelet import BitPlane, WaveletMatrix
from adtally.operators.ordering import running_totals

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "alphabet array<bigint>, planes array<binary>"
)
_MANIFEST_SCHEMA = "shard bigint, shard_start bigint, shard_tokens bigint"
_TOKEN_SCHEMA = (
    "shard bigint, position bigint, token_id bigint, doc_id bigint, offset bigint"
)

# The doc_ids, lengths and concatenated token ids of consecutive documents.
EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def _group_into_shards(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[list[EncodedChunk]]:
    """Encode sorted documents and bucket them by start offset into ranges of ``shard_tokens``."""
    chunks, current_shard, token_offset = [], 0, 0
    for batch in batches:
        token_ids, lengths = encoder.encode(batch["text"], end_id)
        starts = lengths_to_offsets(lengths)
        shard_ids = (token_offset + starts[:-1]) // shard_tokens
        for start, end in pairwise(run_bounds(shard_ids)):
            if shard_ids[start] != current_shard:
                yield chunks
                chunks, current_shard = [], shard_ids[start]
            chunk_token_ids = token_ids[starts[start] : starts[end]].copy()
            doc_ids = batch["doc_id"].take(np.arange(start, end))
            chunks.append((doc_ids, lengths[start:end], chunk_token_ids))
        token_offset += len(token_ids)
    if chunks:
        yield chunks


def _shard_row(shard_id: int, chunks: list[EncodedChunk]) -> pa.RecordBatch:
    doc_ids, lengths, token_ids = zip(*chunks, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [len(matrix)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": [np.concatenate(lengths)],
            "alphabet": [matrix.alphabet],
            "planes": [[plane.words.tobytes() for plane in matrix.planes]],
        }
    )


@dataclass(frozen=True)
class _Shard:
    number: int
    doc_ids: pa.Array
    doc_starts: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def each_of(cls, batch: pa.RecordBatch) -> Iterator["_Shard"]:
        for row in batch.to_struct_array():
            planes = [
                BitPlane(plane.as_py(), row["n_tokens"].as_py())
                for plane in row["planes"]
            ]
            matrix = WaveletMatrix(row["alphabet"].values.to_numpy(), planes)
            starts = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
            yield cls(row["shard"].as_py(), row["doc_ids"].values, starts, matrix)

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> pa.RecordBatch:
        doc_indices = self.doc_starts.searchsorted(positions, "right") - 1
        return pa.record_batch(
            {
                "shard": np.full(len(positions), self.number),
                "position": positions,
                "token_id": token_ids,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.doc_starts[doc_indices],
            }
        )


@dataclass(frozen=True)
class TokenShards:
    """A directory with data files under ``shards`` and a ``manifest`` of shard start offsets."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Encode and write the documents in ascending ``doc_id`` order, each followed by ``end_id``.

        The directory must not already contain shards; the write is complete once the manifest
        exists. Documents are never split, so a very long one produces an oversized shard. Null and
        empty texts are encoded as just ``end_id``. Null ids sort first, ties are broken by a hash
        of the text, and duplicate rows are all written. Empty input produces no shards.
        """
        ship_library(self.spark)
        shared_encoder = SharedEncoder.of(self.spark, tokenizer_path)

        def build_shards(batches: Batches) -> Batches:
            shards = _group_into_shards(
                batches, shared_encoder.get(), end_id, shard_tokens
            )
            for shard_id, chunks in enumerate(
                shards, TaskContext.get().partitionId() << 32
            ):
                yield _shard_row(shard_id, chunks)

        sort_keys = ["doc_id", "key"]
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            document_key().alias("key"),
            text_or_empty().alias("text"),
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        writer = sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(f"{self.folder}/shards", compression="zstd")
        size = F.col("shard_tokens")
        sizes = self._shards().select("shard", F.col("n_tokens").alias("shard_tokens"))
        end_offsets = running_totals(sizes, ["shard"], {"end": size})
        manifest = end_offsets.select(
            "shard", (F.col("end") - size).alias("shard_start"), size
        )
        manifest.write.parquet(f"{self.folder}/manifest")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``shard``, ``shard_start`` and ``shard_tokens``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def _placed(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert a column of shard-local positions to global corpus positions."""
        joined = df.join(self.manifest(), "shard")
        joined = joined.withColumn(
            position_col, F.col(position_col) + F.col("shard_start")
        )
        return joined.drop("shard", "shard_start", "shard_tokens")

    def documents(self, **columns: Column) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian 32-bit token ids. If ``columns`` are given, they
        are computed as soon as a shard is decoded and replace ``ids`` in the output.
        """

        def decode_shards(batch: pa.RecordBatch) -> Batches:
            for shard in _Shard.each_of(batch):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(shard.doc_ids), shard.number),
                        "doc_id": shard.doc_ids,
                        "start": shard.doc_starts[:-1],
                        "n_tokens": np.diff(shard.doc_starts),
                        "ids": byte_slices(shard.matrix.decode(), shard.doc_starts),
                    }
                )

        schema = (
            "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
        decoded = map_batches(self._shards(), decode_shards, schema)
        if columns:
            decoded = decoded.withColumns(columns).drop("ids")
        return self._placed(decoded, "start")

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions ``[start, end)``, reading only overlapping shards' planes.

        Each row has ``position``, ``token_id``, ``doc_id`` and the ``offset`` within that document.
        """
        shard_start = F.col("shard_start")
        overlapping = self.manifest().filter(
            (shard_start < end) & (shard_start + F.col("shard_tokens") > start)
        )

        def read_tokens(batch: pa.RecordBatch) -> Batches:
            offsets = batch["shard_start"].to_pylist()
            for offset, shard in zip(offsets, _Shard.each_of(batch), strict=True):
                positions = np.arange(
                    max(start - offset, 0), min(end - offset, len(shard.matrix))
                )
                yield shard.describe(positions, shard.matrix.access(positions))

        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shards = (
            self._shards()
            .filter(F.col("shard").between(min_shard, max_shard))
            .join(overlapping, "shard")
        )
        return self._placed(map_batches(shards, read_tokens, _TOKEN_SCHEMA), "position")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` in the corpus, using only rank queries."""
        token_ids = sorted(set(token_ids))

        def count_occurrences(batch: pa.RecordBatch) -> Batches:
            for shard in _Shard.each_of(batch):
                counts = [*map(shard.matrix.count, token_ids)]
                yield pa.record_batch(
                    {"token_id": np.int64(token_ids), "found": np.int64(counts)}
                )

        shard_counts = map_batches(
            self._shards(), count_occurrences, "token_id bigint, found bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find all occurrences of a token using select queries. Same schema as ``tokens_between``."""

        def find_occurrences(batch: pa.RecordBatch) -> Batches:
            for shard in _Shard.each_of(batch):
                positions = shard.matrix.occurrences(token_id)
                yield shard.describe(positions, np.full(len(positions), token_id))

        return self._placed(
            map_batches(self._shards(), find_occurrences, _TOKEN_SCHEMA), "position"
        )
