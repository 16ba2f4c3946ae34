"""Maintain the current patents table by upserting deliveries instead of doing full reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from patentloom.model import SOURCE_SCHEMAS
from patentloom.scratch import checkpoint_with_count
from patentloom.sources.keyed import KeyedTable

# A patent's current version is the maximum when ordered by these columns; nulls sort lowest.
_VERSION_ORDER_COLUMNS = ("delivered_at", "patent_title", "patent_date", "patent_type")


def current_patents(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table that holds the latest delivered record for each patent."""
    return KeyedTable(spark, location, SOURCE_SCHEMAS["patents"], "patent_id")


def merge_delivery(spark: SparkSession, delivery: DataFrame, location: str) -> int:
    """Upsert new patents and newer versions; return the number of changed rows.

    Records are replaced whole, including any invalid values. Versions are totally ordered, so the
    merge is idempotent and does not depend on how rows are batched or on batch order.
    """
    table = current_patents(spark, location)
    version = struct(*_VERSION_ORDER_COLUMNS)
    incoming = delivery.groupBy("patent_id").agg(F.max(version).alias("offered"))
    existing = table.lookup(incoming)
    changes, changed_count = checkpoint_with_count(
        incoming.join(
            existing.select("patent_id", version.alias("stored")), "patent_id", "left"
        )
        .filter(isnull("stored") | (col("offered") > col("stored")))
        .select("patent_id", "offered.*")
    )
    if changed_count:
        table.upsert(changes)
    return changed_count
