"""A Bloom filter built from SQL expressions, to filter rows at the scan instead of in a join."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import materialize

# The filter is sent to every task, so its size is capped at this many 64-bit words (32 MB).
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4


def _bit_mask(key: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftrightunsigned(key, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_bloom_filter(
    keys_df: DataFrame, expected_keys: int
) -> Callable[[Column], Column]:
    """Return a membership predicate for the 64-bit hashes in the only column of ``keys_df``.

    Sized for ``expected_keys``, it has no false negatives and a false positive rate below 1%. That
    rate grows beyond 16 million keys, so use it only as a prefilter, never to decide a result.
    """
    num_words = min(MAX_WORDS, expected_keys // _KEYS_PER_WORD + 1)
    key = keys_df[0]
    zero_words_df = keys_df.sparkSession.range(num_words).select(
        "id", F.lit(0).cast("bigint").alias("bits")
    )
    bitset_df = (
        zero_words_df.union(
            keys_df.select(F.pmod(key, F.lit(num_words)), _bit_mask(key))
        )
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias("words")
        )
    )
    bitset = materialize(bitset_df).scalar()

    def might_contain(key_hash: Column) -> Column:
        word = bitset[F.pmod(key_hash, F.lit(num_words)).cast("int")]
        # Filters re-evaluate common subexpressions; a lambda variable computes the hash once here.
        mask = F.transform(F.array(key_hash), _bit_mask)[0]
        return F.bitwise_not(word).bitwiseAND(mask) == 0

    return might_contain
