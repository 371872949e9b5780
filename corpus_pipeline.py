"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. Null text is treated as empty, IDs may be null or
duplicated, extra columns pass through regardless of name, and empty input produces empty output.

Usage: ``python corpus_pipeline.py <data_dir> <output_dir>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.exact_dedup import drop_exact_duplicates
from adtally.llm.language import drop_unidentified, fit_language_model
from adtally.llm.minhash import MinHash
from adtally.llm.near_dedup import drop_near_duplicates
from adtally.llm.packing import pack_pieces
from adtally.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    standard_mix,
    standard_pieces,
)
from adtally.session import build_session
from adtally.sources.scratch import create_scratch_folder, scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop the documents it rejects.

    Texts are rejected if they contain no letters (including nulls) or are ambiguous between two
    languages. With fewer than two training languages, every text containing a letter is kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster.

    Texts are linked when the Jaccard similarity of their five-word shingles is at least 80%.
    Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, returning zero, one or two copies of each document.

    Null is treated as a separate source.
    """
    return standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its position in a training sequence and its token ``ids``.

    Repeated documents are packed once per copy. An empty document yields only the EOS token.
    """
    packed = pack_pieces(standard_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so executor loss
    never recomputes an earlier stage. A stage's scratch files are deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Save packed training pieces as Parquet."
    )
    parser.add_argument("data_dir", help="holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)
