"""The store: a folder with the four working tables as Parquet, such as ``patents.parquet``.

A folder of untyped tables named like ``raw_patents.parquet`` can serve as a store too. Their
dates and years are then typed while reading, and every other value stays as it is.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import (
    RAW_SCHEMAS,
    REGISTRY_SCHEMAS,
    STORE_SCHEMAS,
    TABLE_NAMES,
    PatentTables,
)
from patentloom.sources import files
from patentloom.sources.headers import conform_schema

_STATE_FILE = "_LOAD_STATE"
_LOADING, _LOADED = "loading", "loaded"


def _table_path(store: str, name: str) -> str:
    return files.join(store, f"{name}.parquet")


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with all columns as strings."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(
        _table_path(folder, f"raw_{name}")
    )


def read_raw_tables(spark: SparkSession, folder: str) -> PatentTables:
    """Read all four raw tables."""
    return PatentTables(*[read_raw_table(spark, folder, name) for name in TABLE_NAMES])


def read_registry(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the registry tables: registered companies and the patents that reference them."""
    return [
        spark.read.schema(schema).parquet(_table_path(folder, f"registry_{name}"))
        for name, schema in REGISTRY_SCHEMAS.items()
    ]


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read a typed table from the store, falling back to casting the raw table."""
    path = _table_path(store, name)
    if files.exists(spark, path):
        return spark.read.schema(STORE_SCHEMAS[name]).parquet(path)
    if files.exists(spark, _table_path(store, f"raw_{name}")):
        return conform_schema(read_raw_table(spark, store, name), STORE_SCHEMAS[name])
    raise files.MissingInputError(
        f"The store {store} has no table {name}. Run the load job first."
    )


def read_tables(spark: SparkSession, store: str, *names: str) -> list[DataFrame]:
    """Read related typed tables in the given order. Raise if the store is partially loaded."""
    if files.read_text(spark, files.join(store, _STATE_FILE)) not in (None, _LOADED):
        raise files.MissingInputError(
            f"The store {store} is half loaded. Run the load job again."
        )
    return [read_table(spark, store, name) for name in names]


def open_store(spark: SparkSession, store: str) -> PatentTables:
    """Read all four typed tables from the store."""
    return PatentTables(*read_tables(spark, store, *TABLE_NAMES))


def write_table(df: DataFrame, store: str, name: str) -> None:
    """Overwrite a table, enforcing the column order and types of its schema."""
    conform_schema(df, STORE_SCHEMAS[name]).write.parquet(
        _table_path(store, name), "overwrite"
    )


@contextmanager
def loading(spark: SparkSession, store: str) -> Iterator[None]:
    """Mark the store as partially loaded until the block completes successfully.

    Tables are overwritten one at a time, and readers must not join tables from different loads.
    """
    files.write_text(spark, files.join(store, _STATE_FILE), _LOADING)
    yield
    files.write_text(spark, files.join(store, _STATE_FILE), _LOADED)


def register_views(tables: PatentTables) -> None:
    """Register the four tables as temporary views for Spark SQL."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)
