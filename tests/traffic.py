"""Helpers for measuring the shuffle bytes written by a Spark action."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result and the total size of new shuffle files still on disk."""
    baseline = _get_shuffle_file_sizes(spark)
    result = action()
    return result, sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in baseline
    )


def measure_total_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Like :func:`measure_shuffle_bytes`, but also count files that Spark cleans up during the run."""
    baseline, observed_sizes = _get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.05).not_done:
            observed_sizes |= _get_shuffle_file_sizes(spark)
    observed_sizes |= _get_shuffle_file_sizes(spark)
    return future.result(), sum(
        size for file, size in observed_sizes.items() if file not in baseline
    )
