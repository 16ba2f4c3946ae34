"""Bloom filter prefiltering, so that only the few rows that may need a shuffle are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from patentloom.operators.filters import count_duplicates, empties_to_null
from patentloom.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter, so it can be broadcast for any input size.
SLOTS = 2**19

# Bits set per fingerprint within its word. With only one, a dense filter has many false positives.
_MARKS = 5


def _word_index(fingerprint: Column) -> Column:
    return pmod(shiftright(fingerprint, 6 * _MARKS), lit(SLOTS))


def _bit_mask(fingerprint: Column) -> Column:
    bit_offsets = (
        shiftright(fingerprint, 6 * n).bitwiseAND(63).cast("int") for n in range(_MARKS)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(
    df: DataFrame, fingerprint: Column, scratch_dir: str
) -> DataFrame:
    """Build a Bloom filter of the rows' 64-bit fingerprints, materialized in ``scratch_dir``."""
    grouped_by_slot = df.groupBy(_word_index(fingerprint).alias("slot"))
    return materialize(
        grouped_by_slot.agg(bit_or(_bit_mask(fingerprint)).alias("bits")), scratch_dir
    )


def flag_bloom_matches(
    df: DataFrame, fingerprint: Column, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column``: true for every filter member and for a few false positives."""
    joined = df.withColumn("slot", _word_index(fingerprint)).join(
        broadcast(bloom_filter), "slot", "left"
    )
    might_contain = (
        bitwise_not(zeroifnull("bits")).bitwiseAND(_bit_mask(fingerprint)) == 0
    )
    return joined.select(*df.columns, might_contain.alias(flag_column))


def count_copies_prefiltered(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Apply :func:`count_duplicates`, shuffling only rows whose fingerprint may be duplicated.

    ``df`` is read once, and its rows are materialized in ``scratch_dir``.
    """
    fingerprint = col("fingerprint")
    rows = empties_to_null(df).withColumn("fingerprint", xxhash64(*df.columns))
    rows = materialize(rows, scratch_dir, "zstd")
    duplicate_fingerprints = rows.groupBy(fingerprint).count().filter(col("count") > 1)
    rows = flag_bloom_matches(
        rows,
        fingerprint,
        build_bloom_filter(duplicate_fingerprints, fingerprint, scratch_dir),
        "caught",
    )
    candidate_counts = materialize(
        count_duplicates(rows.filter("caught").select(df.columns)), scratch_dir
    )
    unique_rows = rows.filter(~col("caught")).select(
        *df.columns, lit(1).alias("copies")
    )
    return unique_rows.unionByName(candidate_counts)
