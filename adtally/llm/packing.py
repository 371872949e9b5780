"""Pack documents into fixed-capacity training sequences without splitting any that fit.

``split_into_pieces`` tokenizes the documents, ``pack_pieces`` assigns each piece a sequence and an
offset, and ``assemble_sequences`` concatenates the token ids. Token ids are stored as binary, each
a little-endian 32-bit integer.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.bin_search import best_fit_decreasing, improve_packing
from adtally.llm.encoding import SharedEncoder
from adtally.llm.tasks import (
    Batches,
    lengths_to_offsets,
    byte_slices,
    map_batches,
    ship_library,
)
from adtally.llm.texts import text_or_empty
from adtally.sources.scratch import materialize

PIECES_PER_POOL = 50_000

_PIECES_PER_BATCH = 2048


def split_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    A document is encoded as its token ids followed by ``eos_id``. It is split only if it exceeds
    ``capacity``, and all pieces but the first are then full. Null and empty texts encode to
    ``eos_id`` alone. Every row is treated as a document, even if its id is null or duplicated.
    Empty input returns no rows.
    """
    shared_encoder = SharedEncoder.of(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> Batches:
        token_ids, lengths = shared_encoder.get().encode(batch["text"], eos_id)
        piece_counts = -(-lengths // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        end = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        pieces = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
            }
        )
        bounds = lengths_to_offsets(end - start)
        for chunk_start in range(0, len(doc_idx), _PIECES_PER_BATCH):
            offsets = bounds[chunk_start : chunk_start + _PIECES_PER_BATCH + 1]
            token_bytes = byte_slices(
                token_ids[offsets[0] : offsets[-1]].astype("<u4"), offsets - offsets[0]
            )
            yield pieces.slice(chunk_start, _PIECES_PER_BATCH).append_column(
                "ids", token_bytes
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, split_batch, schema)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("row_no", "ascending")])
    bins = improve_packing(
        best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    # Pieces of equal length are interchangeable, so they are matched to slots by length alone.
    row_nos = np.empty_like(slot_lengths)
    row_nos[np.argsort(slot_lengths, kind="stable")] = pool["row_no"].to_numpy()
    pieces_per_bin = [*map(len, bins)]
    bin_starts = np.repeat(lengths_to_offsets(pieces_per_bin)[:-1], pieces_per_bin)
    offsets = lengths_to_offsets(slot_lengths)[:-1]
    return pa.table(
        {
            "row_no": row_nos,
            "sequence_id": row_nos[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    A full piece forms its own sequence and is never shuffled. The rest are hash-partitioned into
    pools of about ``pool_pieces``, so each pool has the same length distribution as the corpus.
    Each pool is packed by local search on the lengths alone. Every row, including duplicates, is
    assigned exactly once. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    ship_library(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("bigint"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    materialized = materialize(numbered, compression="zstd")
    is_short = F.col("length") < capacity
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = materialized.agg(
        F.count_if(is_short), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    short_pieces = materialized.filter(is_short)
    pool_id = F.pmod(F.xxhash64("row_no"), F.lit(n_short // pool_pieces + 1))
    assignments = (
        short_pieces.select("row_no", "length", pool_id.alias("pool"))
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "row_no bigint, sequence_id bigint, offset bigint",
        )
    )
    full_pieces = materialized.filter(~is_short).withColumns(
        {"sequence_id": F.col("row_no"), "offset": F.lit(0)}
    )
    packed = short_pieces.join(assignments, "row_no").unionByName(full_pieces)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
