"""Streaming jobs for incoming patent records. State is limited to at most one row per week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patentloom.functions import utc_date, week_start
from patentloom.model import STORE_SCHEMAS
from patentloom.operators.extract import Topic, patent_records, topic_patent_ids
from patentloom.operators.trends import count_per_year
from patentloom.scratch import materialize
from patentloom.sources.headers import conform_schema
from patentloom.sources.keyed import KeyedTable
from patentloom.streaming.arrivals import append_rows, publish_totals, table_path


def start_topic_extract(
    records: DataFrame,
    cpc: DataFrame,
    topic: Topic,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming source records that match a topic, without deduplicating them.

    The topic's patent IDs are computed once from ``cpc``; restart to pick up new classifications.
    The query is stateless, so Spark handles skewed join keys adaptively, as in a batch job.
    """
    topic_records_df = records.join(
        materialize(topic_patent_ids(cpc, topic)), "patent_id", "left_semi"
    )
    return append_rows(patent_records(topic_records_df, "delivered_at"), folder, every)


def yearly_trends_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_yearly_trends` in ``folder``."""
    schema = StructType.fromDDL("year int, patent_count long")
    return KeyedTable(spark, table_path(folder), schema, "year")


def start_yearly_trends(
    patents: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain yearly patent counts from a stream of raw or cleaned patent rows."""
    typed_df = conform_schema(patents, STORE_SCHEMAS["patents"], ["patent_id", "year"])
    table = yearly_trends_table(patents.sparkSession, folder)
    return publish_totals(count_per_year(typed_df), table, folder, every)


def weekly_delivery_stats(records: DataFrame) -> DataFrame:
    """Compute the row count, incomplete row count and maximum delay for each delivery week.

    Incomplete rows are those that cleaning would drop. Weeks start on Monday at midnight UTC. The
    delay is the number of days from the patent date to the delivery date.
    """
    delivery_date = utc_date("delivered_at")
    return (
        patent_records(records, "delivered_at")
        .groupBy(week_start(delivery_date).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("filing_date") | isnull("title")).alias("incomplete_rows"),
            F.max(datediff(delivery_date, "filing_date")).alias("max_delay_days"),
        )
    )


def weekly_deliveries_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_weekly_delivery_check` in ``folder``."""
    schema_ddl = (
        "week_start date, row_count long, incomplete_rows long, max_delay_days int"
    )
    return KeyedTable(
        spark, table_path(folder), StructType.fromDDL(schema_ddl), "week_start"
    )


def start_weekly_delivery_check(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`weekly_delivery_stats` from a stream of source records."""
    table = weekly_deliveries_table(records.sparkSession, folder)
    return publish_totals(weekly_delivery_stats(records), table, folder, every)
