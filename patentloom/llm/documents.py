"""Document DataFrame helpers shared by the operators, designed to minimize text data movement."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from patentloom.llm.texts import Texts, text_slices
from patentloom.operators.joins import BROADCAST_ROWS, size_aware_join
from patentloom.scratch import materialize_compacted, checkpoint_with_count
from patentloom.sources.headers import named

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless it is already configured.

    With Spark's default, the JVM and every Python worker each buffer several 64 MB batches. The
    setting is only read at execution time, so the previous value cannot be restored here.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    _limit_arrow_batches(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of their types.

    Spark's hash skips nulls, so null flags are included to distinguish rows that have the same
    value in different columns.
    """
    columns = list(map(named, df.columns))
    return xxhash64(
        *(column.cast("string") for column in columns), *map(isnull, columns)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped. Among rows with the same id, the one with the longest text is
    kept, with ties broken by row hash.
    """
    docs = docs.filter(isnotnull("doc_id"))
    ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    duplicate_ids, count = checkpoint_with_count(ids)
    if not count:
        return docs
    sort_key = struct(octet_length("text"), row_hash(docs))
    deduplicated = (
        size_aware_join(docs, duplicate_ids, count, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    unique_docs = size_aware_join(docs, duplicate_ids, count, "doc_id", "left_anti")
    return unique_docs.unionByName(deduplicated).select(*map(named, docs.columns))


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_ids``, preserving all columns."""
    ids, count = checkpoint_with_count(excluded_ids.select("doc_id"))
    return size_aware_join(docs, ids, count, "doc_id", "left_anti").select(
        *map(named, docs.columns)
    )


def join_details(
    docs: DataFrame, details: DataFrame, estimated_entries: int | None = None
) -> DataFrame:
    """Left-join a wide ``details`` DataFrame that has at most one row per ``doc_id``.

    If the ids in ``details`` are few enough to broadcast, unmatched documents are not shuffled.
    ``estimated_entries`` is the approximate total number of entries listed in ``details``, if
    known, and is used to size the materialized table.
    """
    details = materialize_compacted(details, estimated_entries)
    if details.count() > BROADCAST_ROWS:
        return docs.join(details, "doc_id", "left")
    ids = broadcast(details.select("doc_id"))
    matched = docs.join(ids, "doc_id", "left_semi").join(details, "doc_id")
    return matched.unionByName(
        docs.join(ids, "doc_id", "left_anti"), allowMissingColumns=True
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, size: int, seed: int, balanced: bool = False
) -> DataFrame:
    """Return ``text, label`` for a deterministic sample of up to ``size`` ``doc_id, label`` rows.

    If ``balanced``, the sample is stratified so that rare labels get as many rows as common ones.
    Null labels and null texts are dropped, and texts are deduplicated within each label.
    """
    labels = labels.select("doc_id", "label").dropna()
    if balanced:
        labels = size_aware_join(
            labels, *checkpoint_with_count(labels.groupBy("label").count()), "label"
        )
    else:
        labels = labels.withColumn("count", lit(labels.count()))
    # Filtering on the expected rank lets each task discard nearly all of its rows before sorting.
    expected_rank = (xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5) * col("count")
    sampled_labels = (
        labels.filter(expected_rank < 2 * size)
        .orderBy(expected_rank, "label")
        .limit(size)
        .drop("count")
    )
    sampled_docs = (
        select_id_and_text(docs)
        .filter(isnotnull("text"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    deduplicated = sampled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return deduplicated.select("text", "label").distinct()


def score_column(score: Callable[[Texts], np.ndarray]) -> Column:
    """Return a column that applies ``score`` to ``text``, evaluated once even if used twice."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *map(score, text_slices(texts))]))

    _limit_arrow_batches(SparkSession.active())
    return scores.asNondeterministic()(col("text").cast("string"))
