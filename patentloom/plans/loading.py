"""Load CSV files into the store, overwriting any previous load."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from patentloom.model import STORE_SCHEMAS, TABLE_NAMES
from patentloom.operators.ordering import union_with_label
from patentloom.operators.quality import compute_column_stats
from patentloom.operators.technology import cpc_classifications
from patentloom.plans.outputs import csv_path
from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.bulk import read_sources
from patentloom.sources.delimited import scan_csv
from patentloom.sources.store import (
    loading,
    open_store,
    read_table,
    register_views,
    write_table,
)

log = logging.getLogger(__name__)


def load_tables(
    spark: SparkSession,
    csv_dir: str,
    store: str,
    file_prefix: str = "clean_",
    before_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Overwrite the four store tables from ``<file_prefix><table>.csv`` and verify row counts.

    No rows are dropped and no key constraints are enforced; unparseable dates and years become
    null. The tables are then registered as SQL views. ``before_table`` is called before each table
    is overwritten and may raise to abort the load, which leaves the store marked as partially
    loaded. Returns each stored column's position, type, and row, null and distinct counts.
    """

    def read_input(name: str) -> DataFrame:
        path = csv_path(csv_dir, file_prefix + name)
        files.require_exists(spark, path, "Run the clean job first.")
        return scan_csv(spark, path, STORE_SCHEMAS[name])

    tables = run_concurrently(spark, TABLE_NAMES, read_input)

    def load_table(name: str) -> None:
        if before_table:
            before_table(name)
        observation = Observation()
        write_table(
            tables[name].observe(observation, count("*").alias("rows")), store, name
        )
        _verify_row_count(read_table(spark, store, name), name, observation.get["rows"])

    with loading(spark, store):
        run_concurrently(spark, TABLE_NAMES, load_table)

    stored_tables = open_store(spark, store)
    register_views(stored_tables)
    column_stats = {
        name: compute_column_stats(table)
        for name, table in stored_tables._asdict().items()
    }
    return union_with_label("table_name", column_stats).drop("char_count")


def _verify_row_count(stored_df: DataFrame, name: str, expected_count: int) -> None:
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{name} holds {actual_count} rows, but {expected_count} were loaded."
        )
    log.info("%s: %d rows, such as %s", name, actual_count, stored_df.first())


def load_classifications(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Overwrite the store's ``cpc_classifications`` from the staged sources and read it back."""
    classifications = cpc_classifications(
        *read_sources(spark, source_dir, "cpc", "patents")
    )
    write_table(classifications, store, "cpc_classifications")
    return read_table(spark, store, "cpc_classifications")
