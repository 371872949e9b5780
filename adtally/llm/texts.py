"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Hash the id and text to distinguish documents even when ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty())
