"""A merge-on-read Parquet table with one row per key and support for upserts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, spark_partition_id, struct
from pyspark.sql.types import StructType

from patentloom.sources import files

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_SINCE = "since-"

# Maximum number of key ranges in a lookup's pushdown filter.
_KEY_RANGES = 64
_ROW_GROUP_BYTES = 16 * 1024 * 1024


class KeyedTable:
    """A directory of numbered writes, each sorted by ``key``, with last-write-wins semantics.

    An upsert writes only the incoming rows, and a lookup scans only the relevant key ranges. A
    write is committed once Spark adds its ``_SUCCESS`` marker and is immutable from then on, so
    readers always see the last committed state, even after a crash. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        *key: str,
        max_changes: int = 32,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written."""
        return self._latest(self._live_writes(), lit(True))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the first key column.

        The keys are pushed down as range predicates so that Parquet can skip row groups and pages.
        """
        live_writes = self._live_writes()
        key_column = self.key[0]
        ids_df = keys_df.select(key_column)
        range_filter = (
            _key_range_filter(ids_df, key_column) if live_writes else lit(False)
        )
        return self._latest(live_writes, range_filter).join(
            ids_df, key_column, "left_semi"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must have unique keys. The sort evaluates them twice.

        When there are more than ``max_changes`` live writes, the newest are compacted into one. An
        older write is included only if it is at most twice their combined size. This keeps write
        amplification logarithmic and prevents small upserts from rewriting a large table.
        """
        self._write(rows, _CHANGES)
        live_writes = self._live_writes()
        if len(live_writes) <= self.max_changes:
            return
        sizes = [
            files.size_in_bytes(self.spark, write_path) for write_path in live_writes
        ]
        start = len(live_writes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._latest(live_writes[start:], lit(True))
        self._write(
            compacted_df,
            (
                f"{_SINCE}{_parse_write_number(live_writes[start])}"
                if start
                else _SNAPSHOT
            ),
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table contents with ``rows``."""
        self._write(rows, _SNAPSHOT)

    def superseded(self) -> list[str]:
        """Return the obsolete write directories, which can be archived or deleted."""
        live_writes = self._live_writes()
        inactive_writes = [
            path
            for path in files.list_children(self.spark, self.location)
            if path not in live_writes
        ]
        return [
            path for path in inactive_writes if live_writes and path < live_writes[-1]
        ]

    def _latest(self, write_paths: list[str], predicate: Column) -> DataFrame:
        if not write_paths:
            return self.spark.createDataFrame([], self.schema)
        base_df = (
            self.spark.read.schema(self.schema)
            .parquet(write_paths[0])
            .filter(predicate)
        )
        if len(write_paths) == 1:
            return base_df
        updates_df = (
            self.spark.read.schema(self.schema)
            .parquet(*write_paths[1:])
            .filter(predicate)
            .groupBy(self.key)
            .agg(max_by(struct("*"), "_metadata.file_path").alias("row"))
            .select("row.*")
        )
        return updates_df.unionByName(base_df.join(updates_df, self.key, "left_anti"))

    def _write(self, rows: DataFrame, kind: str) -> None:
        existing_writes = files.list_children(self.spark, self.location)
        write_number = (
            _parse_write_number(existing_writes[-1]) + 1 if existing_writes else 0
        )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        write_path = files.join(self.location, f"{write_number:010d}-{kind}")
        rows.select(self.schema.names).orderBy(self.key).write.options(
            **options
        ).parquet(write_path)

    def _live_writes(self) -> list[str]:
        live_writes, compacted_from = [], None
        for write_path in reversed(files.list_children(self.spark, self.location)):
            if (
                compacted_from is not None
                and _parse_write_number(write_path) >= compacted_from
            ):
                continue
            if files.exists(self.spark, files.join(write_path, "_SUCCESS")):
                live_writes.insert(0, write_path)
                if write_path.endswith(_SNAPSHOT):
                    break
                if since := files.basename(write_path).partition(_SINCE)[2]:
                    compacted_from = int(since)
        return live_writes


def _parse_write_number(write_path: str) -> int:
    return int(files.basename(write_path).partition("-")[0])


def _key_range_filter(ids_df: DataFrame, key_column: str) -> Column:
    """Build a range predicate covering all keys in ``ids_df``. It is exact for small key sets."""
    ranges = (
        ids_df.repartitionByRange(_KEY_RANGES, key_column)
        .groupBy(spark_partition_id())
        .agg(F.min(key_column), F.max(key_column))
        .take(_KEY_RANGES)
    )
    return reduce(
        or_, (col(key_column).between(low, high) for _, low, high in ranges), lit(False)
    )
