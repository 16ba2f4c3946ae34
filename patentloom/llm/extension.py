"""Extension of repeats found in text chunks to maximal repeats in the full documents.

A *group* is the set of ``doc_id, start, length, group_id`` rows for the occurrences of one repeated
passage.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count_if,
    decode,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    reverse,
    struct,
    transform,
    xxhash64,
)

from patentloom.llm.documents import join_details
from patentloom.operators.joins import skew_join
from patentloom.operators.ordering import union_by_name
from patentloom.scratch import materialize

_INITIAL_EXTENSION_BYTES = 256
_EXTENSION_GROWTH_FACTOR = 8


def merge_intervals(intervals: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Merge each key's overlapping or adjacent ``start, length`` intervals into ``start, end``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("end", col("start") + col("length"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Return the zero-based ``[start, end)`` slice of a binary column."""
    return data.substr((start + 1).cast("int"), (end - start).cast("int"))


def extend_to_maximal_groups(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend each group in both directions while all its occurrences match, then deduplicate."""
    texts = docs.select("doc_id", col("text").cast("binary").alias("data"))
    pending = _merge_overlapping_groups(groups)
    finished = []
    max_bytes = _INITIAL_EXTENSION_BYTES
    while not finished or not pending.isEmpty():
        extended = materialize(_extend_groups(pending, texts, max_bytes))
        finished.append(extended.filter("stopped").drop("stopped"))
        pending = extended.filter("NOT stopped").drop("stopped")
        max_bytes = max_bytes * _EXTENSION_GROWTH_FACTOR
    return _merge_overlapping_groups(union_by_name(finished))


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge overlapping groups whose occurrences have the same documents and relative offsets."""
    groups = materialize(groups)
    min_starts = groups.groupBy("group_id").agg(F.min("start").alias("first"))
    pattern_hash = bit_xor(xxhash64("doc_id", col("start") - col("first"))).alias(
        "pattern"
    )
    intervals = (
        skew_join(groups, min_starts, "group_id")
        .groupBy("group_id", col("first").alias("start"), "length")
        .agg(pattern_hash)
    )
    merged = merge_intervals(
        intervals, "pattern", F.min(struct("start", "group_id")).alias("first")
    )
    lengths = merged.select(
        "first.group_id", (col("end") - col("start")).alias("length")
    )
    return materialize(
        skew_join(groups.drop("length"), lengths, "group_id").select(groups.columns)
    )


def _extend_groups(groups: DataFrame, texts: DataFrame, max_bytes: int) -> DataFrame:
    """Extend groups by up to ``max_bytes`` per side, setting ``stopped`` if neither hits the limit.

    The longest common prefix of a set of strings equals that of its lexicographic minimum and
    maximum, so a group's contexts are compared with min/max aggregates and never collected.
    """

    @arrow_udf("long")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        pairs = zip(min_values.to_pylist(), max_values.to_pylist())
        return pa.array([len(commonprefix(pair)) for pair in pairs], pa.int64())

    def extract_context(occurrence: Column) -> Column:
        start = occurrence["start"]
        end = occurrence["start"] + occurrence["length"]
        before = slice_bytes(col("data"), greatest(start - max_bytes, lit(0)), start)
        after = slice_bytes(col("data"), end, least(end + max_bytes, length("data")))
        return struct(
            occurrence["group_id"].alias("group_id"),
            reverse(decode(before, "ISO-8859-1")).alias("left"),
            decode(after, "ISO-8859-1").alias("right"),
        )

    occurrences = collect_list(struct("start", "length", "group_id")).alias("places")
    extensions = (
        join_details(texts, groups.groupBy("doc_id").agg(occurrences))
        .filter(isnotnull("places"))
        .select(inline(transform("places", extract_context)))
        .groupBy("group_id")
        .agg(
            *(
                common_prefix_length(F.min(side), F.max(side)).alias(side)
                for side in ("left", "right")
            )
        )
    )
    return skew_join(groups, extensions, "group_id").select(
        "doc_id",
        (col("start") - col("left")).alias("start"),
        (col("length") + col("left") + col("right")).alias("length"),
        "group_id",
        (greatest("left", "right") < max_bytes).alias("stopped"),
    )
