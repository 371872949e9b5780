"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.encoding import BATCH_BYTES, SharedEncoder
from adtally.llm.tasks import Batches, map_batches
from adtally.llm.texts import text_or_empty


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, without a shuffle.

    ``tokenizer_path`` points to a ``.json`` or ``.model`` file. No special tokens are added; any
    that appear literally in a text are counted as the tokenizer library counts them. Texts are
    encoded in batches of ``batch_bytes``, regardless of row count; a long text is split across
    batches at a safe boundary. Only lengths are returned from the Python workers.

    Null and empty texts have a count of 0. Duplicate rows and null ids are counted like any other
    row. Empty input returns no rows.
    """
    shared_encoder = SharedEncoder.of(docs.sparkSession, tokenizer_path, batch_bytes)

    def count_batch(batch: pa.RecordBatch) -> Batches:
        lengths = pa.array(shared_encoder.get().lengths(batch["text"]))
        yield batch.drop_columns("text").append_column("n_tokens", lengths)

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    return map_batches(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
