"""Streaming jobs for incoming link records.

Duplicates must be detected however late they arrive, so these jobs keep every distinct link in
state. The state is stored on disk and keyed by the full link to distribute it evenly across
executors.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from patentloom.functions import productivity_tier
from patentloom.model import LINK_COLUMNS, text_schema
from patentloom.operators.clean import surviving_ids
from patentloom.operators.extract import valid_assignee_links, valid_inventor_links
from patentloom.operators.filters import drop_incomplete
from patentloom.operators.joins import skew_join
from patentloom.scratch import materialize, working_folder
from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.keyed import KeyedTable
from patentloom.streaming.arrivals import (
    append_rows,
    pin_setting,
    use_rocksdb_state_store,
    default_state_partitions,
    table_path,
    write_batches,
)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Unlike batch ``distinct``, the stateful version has no map-side partial aggregation and would
    shuffle all duplicates of a row to one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def start_link_validation(
    links: DataFrame,
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated links that reference complete rows in the three static raw tables.

    Validation runs in ``foreachBatch`` because Spark only splits skewed join keys outside stateful
    queries. Each micro-batch writes its own ``batch`` partition, which is overwritten on replay.
    """
    ids_by_column = dict(
        zip(LINK_COLUMNS, surviving_ids(patents, inventors, companies))
    )
    valid_ids = run_concurrently(
        links.sparkSession,
        ids_by_column,
        lambda column: materialize(ids_by_column[column].distinct()),
    )

    def append_valid_links(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(batch_df.sparkSession, "links") as scratch_dir:
            # Materialize so every partition commits its state; a pruned join would skip the commit.
            batch_df = materialize(batch_df, scratch_dir)
            for column, ids_df in valid_ids.items():
                batch_df = skew_join(batch_df, ids_df, column, "left_semi")
            partition_path = files.join(table_path(folder), f"batch={batch_id}")
            batch_df.select(*LINK_COLUMNS).write.parquet(partition_path, "overwrite")

    new_links_df = deduplicate_stream(drop_incomplete(links.select(*LINK_COLUMNS)))
    with use_rocksdb_state_store(links.sparkSession):
        return write_batches(new_links_df, "append", append_valid_links, folder, every)


def start_bridge(
    inventor_links: DataFrame,
    assignee_links: DataFrame,
    folder: str,
    every: str | None = None,
    salts: int | None = None,
) -> StreamingQuery:
    """Join the inventor and assignee link streams, appending each distinct match as it occurs.

    The join key is salted to avoid skew from patents with many inventors: inventors are hashed into
    ``salts`` buckets, and the patent's few assignees are replicated to each. More salts reduce skew
    but increase assignee state; the default is the square root of twice the state partition count.
    The value is persisted with the job, and restarting with a different one raises an error.
    """
    spark = inventor_links.sparkSession
    salts = pin_setting(
        spark, folder, "salts", salts, math.isqrt(2 * default_state_partitions(spark))
    )
    inventors_df = deduplicate_stream(valid_inventor_links(inventor_links))
    inventors_df = inventors_df.withColumn(
        "salt", pmod(F.hash("inventor_id"), lit(salts))
    )
    assignees_df = deduplicate_stream(valid_assignee_links(assignee_links))
    assignees_df = assignees_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    bridge_df = inventors_df.join(assignees_df, ["patent_id", "salt"]).select(
        *LINK_COLUMNS
    )
    with use_rocksdb_state_store(spark):
        return append_rows(bridge_df, folder, every)


def inventor_tiers_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_inventor_tiers` in ``folder``."""
    schema = text_schema("inventor_id", "patent_count", "tier", patent_count=LongType())
    return KeyedTable(spark, table_path(folder), schema, "inventor_id")


def start_inventor_tiers(
    links: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the distinct patent count and tier of inventors with new patents in each micro-batch.

    Rows contain running totals rather than increments, so replaying a batch is idempotent.
    """
    table = inventor_tiers_table(links.sparkSession, folder)
    tiers_df = (
        deduplicate_stream(links.select("patent_id", "inventor_id").dropna())
        .groupBy("inventor_id")
        .agg(count("*").alias("patent_count"))
        .withColumn("tier", productivity_tier("patent_count"))
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with working_folder(batch_df.sparkSession, "tiers") as scratch_dir:
            table.upsert(materialize(batch_df, scratch_dir))

    with use_rocksdb_state_store(links.sparkSession):
        return write_batches(tiers_df, "update", upsert_batch, folder, every)
