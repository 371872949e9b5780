"""Near-duplicate detection with b-bit MinHash.

1. Compute signatures during the scan, and collapse texts with identical shingle sets into one node.
2. Compare nodes that share an LSH band by their packed signatures (XOR and popcount). The resulting
   candidate pairs are connected into candidate groups.
3. Fetch only the candidates' texts, once each, and verify their edges on the full shingle sets.
   In large groups, texts with too many unique shingles are pruned using shingle counts.

A text's shingle set is its distinct word n-grams after ASCII lower-casing; a text shorter than one
n-gram is a single shingle. A null text or one with no words has an empty set and matches no other
document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bloom import build_bloom_filter
from adtally.llm.linking import link_within_groups
from adtally.llm.minhash import MinHash
from adtally.llm.tasks import Batches, map_batches
from adtally.llm.texts import document_key, text_or_empty
from adtally.operators.joins import join_lookup_table
from adtally.sources.scratch import materialize

BLOCK_ROWS = 512

# When sizing blocks for text comparison, a text counts as one row per this many bytes, rounded up.
_BYTES_PER_ROW = 4096

_SETS_PER_BATCH = 256


def _document_join_key() -> Column:
    """Return the key that identifies a document across scans. The struct makes joins null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), document_key().alias("key")
    )


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize one signature row per document. Among duplicates, the lowest ``rank`` is kept."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> Batches:
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "key", "weight")
        }
        yield pa.record_batch(passthrough_columns | minhash.sign(batch["text"]))

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("key"),
        F.ceil(F.octet_length(text_or_empty()) / _BYTES_PER_ROW).alias("weight"),
        text_or_empty().cast("binary").alias("text"),
    )
    signatures = map_batches(
        texts,
        compute_batch_signatures,
        "doc_id bigint, key bigint, weight bigint, n_shingles bigint, fingerprint binary, "
        "signature binary, bands array<bigint>",
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    identity = F.struct("doc_id", "key").alias("identity")
    rank = F.struct(F.isnull("doc_id").alias("no_id"), identity, row_no)
    fallback_fingerprint = F.concat_ws(":", "doc_id", "key").cast("binary")
    fingerprint = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        fallback_fingerprint
    )
    ranked = signatures.withColumns({"rank": rank, "fingerprint": fingerprint})
    return materialize(ranked.drop("doc_id", "key"))


def _candidate_groups(nodes: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    """Return the candidate nodes, each with a ``group`` that contains all its candidate matches."""
    buckets = nodes.filter("n_shingles > 0").select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    components = link_within_groups(
        buckets, signatures, minhash.likely_pairs, block_rows
    )
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    grouped = components.union(roots).withColumnRenamed("component", "group")
    return grouped.join(
        nodes.select("node", "weight", "n_shingles", "rank.identity"), "node"
    )


def filter_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the ``members`` that could meet the threshold with another member of their ``group``.

    A shingle unique to one text cannot be in any intersection. This gives an upper bound on
    similarity: at best, a match contains all the text's other shingles and is as short as any text
    in the group. If that bound is below the threshold, the text has no match. A single count per
    shingle therefore prunes large groups of templated texts that are similar but not duplicates.

    ``members`` must have ``node`` and ``n_shingles``; ``texts`` has each node's ``payload``.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Batches:
        for start in range(0, batch.num_rows, _SETS_PER_BATCH):
            chunk = batch.slice(start, _SETS_PER_BATCH)
            shingle_sets = [
                minhash.shingles(text.as_py()).view(np.int64)
                for text in chunk["payload"]
            ]
            yield chunk.select(["node"]).append_column(
                "set", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    member_texts = texts.join(members, "node", "left_semi")
    unique_counts = (
        map_batches(member_texts, compute_shingles, "node bigint, set array<bigint>")
        .select("node", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_unique"))
    )
    size = F.col("n_shingles")
    n_shared = size - F.coalesce("n_unique", F.lit(0))
    candidates = materialize(
        members.join(unique_counts, "node", "left").filter(
            minhash.reaches(n_shared, size)
        )
    )
    min_sizes = candidates.groupBy("group").agg(F.min(size).alias("shortest"))
    min_union = size + F.greatest("shortest", n_shared) - n_shared
    filtered = join_lookup_table(candidates, min_sizes, "group").filter(
        minhash.reaches(n_shared, min_union)
    )
    return filtered.select(members.columns)


def _verify_components(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return the connected components after verifying candidate edges against the full texts."""
    members = materialize(candidates)
    might_contain = build_bloom_filter(members.select("identity.key"), members.count())
    texts = (
        docs.filter(might_contain(document_key()))
        .select(
            _document_join_key().alias("identity"),
            text_or_empty().cast("binary").alias("payload"),
        )
        .dropDuplicates(["identity"])
        .join(members, "identity")
    )
    texts = materialize(texts.select("node", "payload"))
    return link_within_groups(
        members.drop("identity"),
        texts,
        minhash.alike_pairs,
        block_rows,
        screen=lambda unresolved: filter_candidates(unresolved, texts, minhash),
    )


def _with_representatives(
    docs: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return each row's ``n_shingles``, ``rank`` and ``leader``, its component's lowest rank."""
    signatures = _compute_signatures(docs, minhash)
    nodes = materialize(
        signatures.groupBy("fingerprint")
        .agg(
            F.min("rank").alias("rank"),
            F.min_by("weight", "rank").alias("weight"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "signature", "bands")
            ),
        )
        .withColumn("node", F.col("rank.row_no"))
    )
    components = _verify_components(
        docs, _candidate_groups(nodes, minhash, block_rows), minhash, block_rows
    )
    labelled = materialize(
        nodes.join(components, "node", "left").select(
            "fingerprint", "rank", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("rank").alias("leader"))
    lookup = join_lookup_table(labelled, representatives, "component").select(
        "fingerprint", "leader"
    )
    return join_lookup_table(
        signatures.select("fingerprint", "n_shingles", "rank"), lookup, "fingerprint"
    ).withColumn("kept", F.col("rank.row_no") == F.col("leader.row_no"))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Exactly one row per
    component is ``kept``, and it has that id. Null ids sort last, ties between equal ids are broken
    by a hash of the text, and repeated rows count as duplicates. Empty input returns no rows.

    Each task compares about ``2 * block_rows`` documents at a time, or fewer if they are long.
    ``block_rows`` does not affect the result.
    """
    return _with_representatives(docs, minhash, block_rows).select(
        "rank.identity.doc_id",
        "n_shingles",
        F.col("leader.identity.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    A Bloom filter identifies documents that are definitely kept during the scan, so they are never
    shuffled.
    """
    duplicate_keys = materialize(
        _with_representatives(docs, minhash, block_rows)
        .groupBy("rank.identity")
        .agg(F.max("kept").alias("stays"), F.min("kept").alias("certain"))
        .filter(~F.col("certain"))
    )
    maybe_duplicate = build_bloom_filter(
        duplicate_keys.select("identity.key"), duplicate_keys.count()
    )(document_key())
    deduplicated = (
        docs.filter(maybe_duplicate)
        .select(_document_join_key().alias("identity"), F.struct("*").alias("row"))
        .join(duplicate_keys.filter(~F.col("stays")), "identity", "left_anti")
        .groupBy("identity")
        .agg(F.max_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return docs.filter(~maybe_duplicate).union(deduplicated.select("row.*"))
