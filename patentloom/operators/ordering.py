"""Top-N, row numbering and ranking that avoid moving a large table into a single partition."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from patentloom.scratch import checkpoint

SortKeys = Sequence[Column | str]


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys (code point order, nulls last), used for all tie-breaking."""
    return [asc_nulls_last(column) for column in columns]


def patent_count_sort_keys(*tie_breakers: str) -> list[Column]:
    """Return sort keys for ``patent_count`` descending, then ``tie_breakers`` ascending."""
    return [desc("patent_count"), *ascending(*tie_breakers)]


def top_n(df: DataFrame, sort_keys: SortKeys, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows by ``sort_keys``, or all rows sorted if ``limit`` is None."""
    sorted_df = df.orderBy(*sort_keys)
    return sorted_df if limit is None else sorted_df.limit(limit)


def materialize_top_n(df: DataFrame, sort_keys: SortKeys, limit: int) -> DataFrame:
    """Evaluate :func:`top_n` eagerly, so Spark knows its size and reuse needs no recomputation."""
    return df.sparkSession.createDataFrame(
        top_n(df, sort_keys, limit).toArrow()
    ).coalesce(1)


def top_n_per_group(
    df: DataFrame, group_column: str, sort_keys: SortKeys, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``position``.

    To handle skewed groups, the limit is applied within each input partition first, so the final
    window only sees each partition's top rows.
    """

    def limit_per_group(rows: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
        return rows.withColumn("position", position).filter(col("position") <= limit)

    partition_top_n = limit_per_group(
        df.withColumn("task", spark_partition_id()), group_column, "task"
    )
    return limit_per_group(partition_top_n.drop("task"), group_column)


def preview_rows(
    df: DataFrame, n: int, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return a deterministic preview: the first ``n`` rows by ``order_by`` (default: all columns)."""
    return top_n(df, ascending(*(order_by or df.columns)), n)


def add_position(small_df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Add a 1-based ``position`` to a small DataFrame, such as a top-N or one row per year."""
    return small_df.withColumn(
        "position", row_number().over(Window.orderBy(*sort_keys))
    )


def top_n_with_position(df: DataFrame, sort_keys: SortKeys, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``sort_keys``, each with its ``position``."""
    return add_position(top_n(df, sort_keys, limit), sort_keys)


def add_position_distributed(df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Add a 1-based ``position`` to a table of any size; ``sort_keys`` must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The checkpoint keeps the partitioning stable between computing the
    offsets and applying them.
    """
    partitioned = checkpoint(
        df.orderBy(*sort_keys).select(
            "*",
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    cumulative_count = F.sum(count("*")).over(Window.orderBy("range"))
    offsets = partitioned.groupBy("range").agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    return partitioned.join(broadcast(offsets), "range").select(
        *df.columns, (col("serial") + col("shift")).alias("position")
    )


def build_rank_lookup(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``rank`` and ``dense_rank`` of each distinct ``patent_count`` per ``by`` group.

    ``population`` is the group's row count and ``credited`` is the sum of its patent counts.
    Joining this lookup back ranks every row without a full sort. It stays small: d distinct counts
    need at least d(d+1)/2 links, so a trillion links give under 1.5 million rows per group.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("patent_count"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_count = col("count")
    histogram = counts.groupBy(*by, "patent_count").count()
    return histogram.select(
        *by,
        "patent_count",
        (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("rank"),
        row_number().over(rank_window).alias("dense_rank"),
        F.sum(tie_count).over(group_window).alias("population"),
        F.sum(tie_count * col("patent_count")).over(group_window).alias("credited"),
    )


def ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a position and row count: near-equal tiles, larger ones first."""
    tile_size = floor(row_count / num_tiles)
    num_larger_tiles = row_count % num_tiles
    in_larger_tile = position <= num_larger_tiles * (tile_size + 1)
    return (
        when(in_larger_tile, ceil(position / (tile_size + 1)))
        .otherwise(ceil(try_divide(position - num_larger_tiles, tile_size)))
        .cast("int")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, adding each DataFrame's key as a leading ``label_column``."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
