"""Corpus operators with their production settings, run over a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.encoding import tokenizer_path
from adtally.llm.exact_dedup import content_hash, find_exact_duplicates
from adtally.llm.language import fit_language_model, identify_languages
from adtally.llm.minhash import MinHash
from adtally.llm.mixing import Mix, plan_mix, assign_round_robin_weights
from adtally.llm.near_dedup import find_near_duplicates
from adtally.llm.neighbours import nearest_neighbours
from adtally.llm.packing import split_into_pieces, pack_pieces
from adtally.llm.page_text import extract_main_text
from adtally.llm.secret_scan import BASE_KINDS, scan_secrets
from adtally.llm.token_counts import count_tokens
from adtally.llm.token_shards import TokenShards
from adtally.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix with round-robin source weights 3, 1, 2, a 150% word budget and up to 2 epochs."""
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, (3, 1, 2)),
        budget_ratio=1.5,
        max_epochs=2,
    )


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, with token ids and a checksum."""
    pieces = split_into_pieces(
        docs, tokenizer_path(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "templated")


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, using ``source`` as the owner."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        F.sha2(_format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity over five-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )
    # The report is keyed by id, so every row with its group's smallest id is marked as kept.
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back as one row per document."""
    shards = TokenShards(spark, create_scratch_folder(spark, "tokens"))
    shards.write(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return shards.documents(ids_crc32=F.crc32("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix."""
    return standard_mix(read_table(spark, data_dir, "documents")).allotments()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), *predicted.columns[1:]
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and content hash."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), text_sha256=content_hash()
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = standard_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


QUERIES = {
    query.__name__: query
    for query in (
        page_texts,
        secret_spans,
        similar_vectors,
        near_copies,
        stored_tokens,
        token_counts,
        source_mix,
        predicted_languages,
        exact_copies,
        packed_pieces,
    )
}
