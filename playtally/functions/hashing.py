"""Hash-based expressions: experiment bucketing, deterministic sampling and distinct-count sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.numbers import sum_columns, as_column, zero_if_null

# 2^13 registers: a standard error of about 1.1% using at most 8 KB per sketch.
SKETCH_PRECISION = 13


def md5_mod(text: Column, modulus: int) -> Column:
    """Return the MD5 digest of ``text``, interpreted as a big-endian integer, modulo ``modulus``.

    No SQL type holds 128 bits, so each 32-bit word is weighted by its place value modulo ``modulus``.
    """
    digest = F.md5(text)
    words = [
        F.conv(F.substring(digest, 1 + 8 * index, 8), 16, 10) for index in range(4)
    ]
    weighted_words = [
        word.cast("bigint") * pow(2, 32 * position, modulus)
        for position, word in enumerate(reversed(words))
    ]
    return sum_columns(weighted_words) % modulus


def deterministic_uniform(low: float, high: float, *keys: Column) -> Column:
    """Return a uniform sample derived from a hash of ``keys``, so task retries produce the same value."""
    fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
    return low + (high - low) * fraction


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch ignores empty strings, which are valid ids here.
    """
    column = as_column(value)
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def merged_distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the estimated distinct count."""
    return zero_if_null(F.hll_sketch_estimate(F.hll_union_agg(sketch)))
