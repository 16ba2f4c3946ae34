"""A seeded, uniform, two-pass shuffle of a table into shards of equal row counts.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly
random permutation (Sandelius, 1962), which is split into shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.arrays import counts_to_offsets
from patentloom.llm.documents import row_hash
from patentloom.sources.headers import named

BUCKET_BYTES = 16 << 20

# Bucket offsets are broadcast to every task, so cap the count and let buckets grow instead.
_MAX_BUCKETS = 1 << 22

_ROW_OVERHEAD_BYTES = 32
_POSITION_COLUMNS = ("shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output as Parquet partitioned by shard, and read it back.

    Each file is sorted by ``slot``. Nothing is overwritten: ``path`` must not exist yet.
    """
    sharded_df = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sorted_df = sharded_df.sortWithinPartitions(*_POSITION_COLUMNS)
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based index in that shard.

    Shard row counts differ by at most one. The order depends on the row values, the seed and the
    bucket size, never on partitioning. Rows with nulls and duplicate rows are shuffled like any
    other, existing ``shard`` or ``slot`` columns are replaced, and empty input gives an empty
    result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop(*_POSITION_COLUMNS)
    column_bytes = (octet_length(named(column).cast("string")) for column in df.columns)
    hashed_df = df.select(
        struct("*").alias("record"),
        xxhash64(lit(seed), row_hash(df)).alias("draw"),
        sum(map(zeroifnull, column_bytes), lit(_ROW_OVERHEAD_BYTES).cast("long")).alias(
            "bytes"
        ),
    )
    total_bytes = hashed_df.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = min(
        max(math.ceil(total_bytes / bucket_bytes), num_shards), _MAX_BUCKETS
    )
    bucket_col = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")
    row_counts, byte_counts = _bucket_sizes(hashed_df, bucket_col, num_buckets)
    skewed_buckets = np.flatnonzero(
        (byte_counts > 2 * byte_counts.mean())
        & (row_counts > 2 * row_counts.mean() + 8)
    )
    if len(skewed_buckets):
        hashed_df = _salt_duplicates(
            hashed_df, bucket_col.isin(skewed_buckets.tolist())
        )
        row_counts, _ = _bucket_sizes(hashed_df, bucket_col, num_buckets)

    total_rows = int(row_counts.sum())
    bucket_offsets = df.sparkSession.sparkContext.broadcast(
        counts_to_offsets(row_counts)
    )
    shard_offsets = np.array(
        [-(-shard * total_rows // num_shards) for shard in range(num_shards)]
    )

    def shuffle_bucket(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        order = np.argsort(table["draw"].to_numpy())
        order = order[
            fisher_yates(len(table), np.random.default_rng([seed % 2**64, bucket_id]))
        ]
        positions = bucket_offsets.value[bucket_id] + np.arange(len(table))
        shard_ids = np.searchsorted(shard_offsets, positions, "right") - 1
        return pa.table(
            {
                "record": table["record"].take(order),
                "slot": positions - shard_offsets[shard_ids],
                "shard": shard_ids.astype(np.int32),
            }
        )

    schema = (
        hashed_df.select("record").schema.add("slot", "long").add("shard", "integer")
    )
    partitioned_df = hashed_df.select(bucket_col, "draw", "record").repartitionById(
        num_buckets, "bucket"
    )
    shuffled_df = partitioned_df.groupBy("bucket").applyInArrow(shuffle_bucket, schema)
    return shuffled_df.select("record.*", "slot", "shard")


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)`` using the Fisher-Yates shuffle."""
    order = list(range(count))
    swap_indices = rng.integers(np.arange(count), endpoint=True).tolist()
    for i in reversed(range(count)):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order


def _bucket_sizes(df: DataFrame, bucket_col: Column, num_buckets: int) -> np.ndarray:
    """Return the row count and byte size of each bucket."""
    bucket_ids, *totals = (
        df.groupBy(bucket_col).agg(F.count("*"), F.sum("bytes")).toArrow().columns
    )
    sizes = np.zeros((2, num_buckets), np.int64)
    sizes[:, bucket_ids.to_numpy()] = [total.to_numpy() for total in totals]
    return sizes


def _salt_duplicates(df: DataFrame, is_skewed: Column) -> DataFrame:
    """Salt the hashes of rows in skewed buckets, since duplicate rows hash to the same bucket.

    Duplicates are counted and then exploded in chunks, so no single task generates every copy.
    """
    chunk_size = 1_000
    copy_indices = sequence("first", least(col("first") + chunk_size, col("count")) - 1)
    salted_df = (
        df.filter(is_skewed)
        .groupBy(df.columns)
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), col("count") - 1, lit(chunk_size)))
        )
        .repartition("draw", "first")
        .withColumn("copy", explode(copy_indices))
        .select("record", xxhash64("draw", "copy").alias("draw"), "bytes")
    )
    return df.filter(~is_skewed).union(salted_df)
