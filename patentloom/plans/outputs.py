"""Helpers for saving job results as named CSV and Parquet outputs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.delimited import scan_csv, sink_csv

log = logging.getLogger(__name__)


def csv_path(directory: str, name: str) -> str:
    """Return the path of a named CSV, which may be a single file or a directory of part files."""
    return files.join(directory, f"{name}.csv")


def save_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``<name>.csv``, log its size, and read it back with all columns as strings."""
    spark = df.sparkSession
    path = csv_path(output_dir, name)
    sink_csv(df, path)
    log.info("%s: %d bytes", path, files.size_in_bytes(spark, path))
    return scan_csv(spark, path)


def save_csvs(
    spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Save multiple results concurrently with :func:`save_csv`."""
    return run_concurrently(
        spark, results, lambda name: save_csv(results[name], output_dir, name)
    )


def save_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<name>.parquet`` and read it back."""
    path = files.join(output_dir, f"{name}.parquet")
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
