"""File source and sinks shared by the streaming jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from patentloom.session import defaults_applied, is_local
from patentloom.sources import files
from patentloom.sources.keyed import KeyedTable

BYTES_PER_BATCH = 8 * 1024**3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arrivals(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir`` or its subdirectories.

    A backlog is processed in micro-batches of up to ``bytes_per_batch``, with at least one file
    per batch.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch)
        .parquet(input_dir)
    )


def table_path(folder: str) -> str:
    """Return the output table path for the job directory ``folder``."""
    return files.join(folder, "table")


def append_rows(
    df: DataFrame, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to the job's Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", table_path(folder))
    return _start_query(df.sparkSession, writer, folder, trigger_interval)


def publish_totals(
    totals_df: DataFrame, table: KeyedTable, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Write a snapshot of a small aggregate, such as weekly totals, after each micro-batch.

    The previous snapshot remains readable until the new one is committed.
    """

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(
            batch_df.sparkSession.createDataFrame(batch_df.toArrow()).coalesce(1)
        )

    return write_batches(
        totals_df, "complete", write_snapshot, folder, trigger_interval
    )


def pin_setting(
    spark: SparkSession, folder: str, name: str, requested: int | None, default: int
) -> int:
    """Persist a setting that the job's state depends on at first start; validate it on restart."""
    path = files.join(folder, f"{name}.txt")
    stored = files.read_text(spark, path)
    if not stored:
        files.write_text(spark, path, str(requested or default))
        return requested or default
    if requested not in (None, int(stored)):
        raise ValueError(
            f"The job in {folder} was started with {name}={stored} for good."
        )
    return int(stored)


def default_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new job.

    Spark cannot adjust this adaptively, and in local mode its default of 200 would make every
    micro-batch take about a minute. Local mode therefore defaults to one partition per core.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def write_batches(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent to handle replays."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start_query(df.sparkSession, writer, folder, trigger_interval)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Trigger at an interval such as ``10 minutes``; if None, process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with defaults_applied(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(default_state_partitions(spark))}
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=files.join(folder, "progress")
        )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Default queries started in this block to the RocksDB state store instead of the JVM heap."""
    return defaults_applied(spark, _ROCKSDB_SETTINGS)
