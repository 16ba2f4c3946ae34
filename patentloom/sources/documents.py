"""Helpers for writing a report of totals and short ordered lists as a single JSON file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct, to_json

from patentloom.sources import files


def collect_ordered_list(df: DataFrame, item: Column) -> Column:
    """Return a scalar subquery collecting ``item`` from a small ``df``, ordered by ``position``."""
    entries = sort_array(collect_list(struct("position", item.alias("item"))))
    return df.agg(entries["item"]).scalar()


def write_document(spark: SparkSession, path: str, **fields: Column) -> DataFrame:
    """Write or overwrite a pretty-printed JSON document and read it back as a single row.

    Null fields are included so that all entries in a list have the same keys.
    """
    document_df = spark.range(1, numPartitions=1).select(
        [value.alias(name) for name, value in fields.items()]
    )
    json_col = to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    files.write_text(spark, path, document_df.select(json_col).first()[0] + "\n")
    return spark.read.schema(document_df.schema).json(
        path, multiLine=True, mode="FAILFAST"
    )
