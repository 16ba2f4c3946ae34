"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from patentloom.session import is_local
from patentloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_root_lock = threading.Lock()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where that is unset, the context's checkpoint folder serves. Only a local session falls back
    to a temporary folder, since on a cluster the executors could not see it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or _create_local_scratch_root(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_scratch_root(spark: SparkSession) -> str:
    return _create_unique_dir(spark, f"file://{tempfile.gettempdir()}", "patentloom")


def _create_unique_dir(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    unique_dir = files.join(parent_dir, f"{purpose}-{uuid.uuid4().hex}")
    fs, path = files.get_fs_and_path(spark, unique_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return unique_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the scratch root, deleted when the application exits."""
    return _create_unique_dir(spark, get_scratch_root(spark), purpose)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like :func:`create_scratch_dir`, but delete the directory when the ``with`` block exits.

    Intended for large intermediate tables.
    """
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        _delete_scratch_dir(spark, scratch_dir)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    fs, path = files.get_fs_and_path(spark, scratch_dir)
    fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, for reuse and to truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``df`` and its row count, observed during the write."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def materialize(
    df: DataFrame, parent_dir: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet under ``parent_dir`` (default: the scratch root) and read it back.

    This costs slightly more than :func:`checkpoint`, but later reads benefit from column pruning
    and Spark plans joins using the table's actual size instead of an estimate from its lineage.
    """
    spark = df.sparkSession
    table_dir = _create_unique_dir(
        spark, parent_dir or get_scratch_root(spark), "table"
    )
    df.write.parquet(table_dir, "append", compression=codec)
    materialized_df = spark.read.schema(df.schema).parquet(table_dir)
    _materialized_paths[materialized_df] = table_dir
    return materialized_df


def materialize_compacted(
    df: DataFrame, estimated_rows: int | None, rows_per_file: int = 200_000
) -> DataFrame:
    """Like :func:`materialize`, but use ``estimated_rows``, if known, to avoid many small files.

    Repartition only if the shuffle partition count is at least twice the target file count.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_files = (
        shuffle_partitions
        if estimated_rows is None
        else 1 + estimated_rows // rows_per_file
    )
    return materialize(
        df.repartition(num_files) if 2 * num_files <= shuffle_partitions else df
    )


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _materialized_paths.pop(df))
