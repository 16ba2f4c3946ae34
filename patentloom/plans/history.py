"""Maintain an SCD Type 2 history of patent records to trace corrections and reproduce old reports.

A late-arriving record can fall between two identical records and turn the second into a new
version. The table therefore stores one row per patent and delivery timestamp, and rows that changed
nothing have a null version.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    lag,
    least,
    struct,
    when,
)
from pyspark.sql.types import StructType

from patentloom.functions import utc_date
from patentloom.model import SOURCE_SCHEMAS
from patentloom.operators.joins import skew_join
from patentloom.scratch import materialize, working_folder
from patentloom.sources.keyed import KeyedTable

_KEY_COLUMNS = ("patent_id", "delivered_at")
# Records with the same key are deduplicated to the maximum by these columns; nulls sort lowest.
_TRACKED_COLUMNS = ("patent_title", "patent_date", "patent_type")


def _table(spark: SparkSession, location: str) -> KeyedTable:
    version_fields = StructType.fromDDL("version int, valid_to timestamp")
    return KeyedTable(
        spark,
        location,
        StructType([*SOURCE_SCHEMAS["patents"], *version_fields]),
        *_KEY_COLUMNS,
    )


def merge_into_history(spark: SparkSession, delivery: DataFrame, location: str) -> int:
    """Merge a delivery into the history table; return the number of changed rows.

    The merge is idempotent and does not depend on how rows are batched or on batch order.
    """
    table = _table(spark, location)
    row_state = struct(*_TRACKED_COLUMNS, "version", "valid_to")
    existing = table.lookup(delivery.select("patent_id").distinct()).withColumn(
        "stored", row_state
    )
    with working_folder(spark, "history") as work_dir:
        records = materialize(
            existing.unionByName(
                delivery.select(*_KEY_COLUMNS, *_TRACKED_COLUMNS),
                allowMissingColumns=True,
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.max(struct(*_TRACKED_COLUMNS)).alias("values"),
                F.max("stored").alias("stored"),
            ),
            work_dir,
        )
        versioned = _add_version_columns(records).select(
            *_KEY_COLUMNS, "values.*", "version", "valid_to", "stored"
        )
        changes = materialize(
            versioned.filter(~row_state.eqNullSafe(col("stored"))), work_dir
        )
        if changed_count := changes.count():
            table.upsert(changes)
    return changed_count


def _add_version_columns(records: DataFrame) -> DataFrame:
    """Set ``version`` and ``valid_to`` on records whose ``values`` differ from the previous record.

    A patent can have any number of deliveries, so record-level windows are partitioned by patent
    and day to limit skew. State that spans days is computed from one summary row per day.
    """
    intraday_window = Window.partitionBy("patent_id", "day").orderBy("delivered_at")
    daily_window = Window.partitionBy("patent_id").orderBy("day")
    changed_at = when(
        lag("values").over(intraday_window) != col("values"), col("delivered_at")
    )
    records = records.withColumn("day", utc_date("delivered_at")).withColumn(
        "change", changed_at
    )

    differs_from_prev_day = (
        ~lag("last.values").over(daily_window).eqNullSafe(col("first.values"))
    )
    new_version_count = col("changes") + isnotnull("opening").cast("int")
    daily_window_desc = Window.partitionBy("patent_id").orderBy(desc("day"))
    daily_summary = (
        records.groupBy("patent_id", "day")
        .agg(
            F.min(struct("delivered_at", "values")).alias("first"),
            F.max(struct("delivered_at", "values")).alias("last"),
            count("change").alias("changes"),
            F.min("change").alias("first_change"),
        )
        .withColumn("opening", when(differs_from_prev_day, col("first.delivered_at")))
        .select(
            "patent_id",
            "day",
            "opening",
            (F.sum(new_version_count).over(daily_window) - new_version_count).alias(
                "earlier_versions"
            ),
            F.min(least("opening", "first_change"))
            .over(_preceding_rows_window(daily_window_desc))
            .alias("later"),
        )
    )

    is_new_version = isnotnull("change") | equal_null("delivered_at", "opening")
    intraday_window_desc = Window.partitionBy("patent_id", "day").orderBy(
        desc("delivered_at")
    )
    next_version_at = F.min(when(is_new_version, col("delivered_at"))).over(
        _preceding_rows_window(intraday_window_desc)
    )
    version = col("earlier_versions") + count_if(is_new_version).over(intraday_window)
    return skew_join(records, daily_summary, ["patent_id", "day"]).withColumns(
        {
            "version": when(is_new_version, version.cast("int")),
            "valid_to": when(is_new_version, coalesce(next_version_at, "later")),
        }
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each patent's versions, numbered from 1; ``valid_to`` is null for the current one."""
    return (
        _table(spark, location)
        .read()
        .filter(isnotnull("version"))
        .withColumnRenamed("delivered_at", "valid_from")
        .select(
            "patent_id",
            "version",
            *reversed(_TRACKED_COLUMNS),
            "valid_from",
            "valid_to",
        )
    )


def patents_as_of(spark: SparkSession, location: str, instant: datetime) -> DataFrame:
    """Return the patents table as of ``instant``, including deliveries at that exact timestamp."""
    is_expired = (col("valid_to") <= instant).eqNullSafe(True)
    return read_history(spark, location).filter(
        (col("valid_from") <= instant) & ~is_expired
    )
