"""Checks for whether a large delimited file can be split across tasks."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.files.maxPartitionBytes`` setting in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def has_one_record_per_line(spark: SparkSession, path: str, separator: str) -> bool:
    """Return whether the input has no multiline records and can be split at any line boundary.

    The scan runs in parallel and stops at the first line with an unclosed quote. A stray carriage
    return, a whitespace-only line or a leading BOM (U+FEFF) also yields False, because parsers
    handle these inconsistently.
    """
    field_pattern = rf'(?>"(?:[^"\r]++|"")*+"|[^"{separator}\r][^{separator}\r]*+|)'
    ambiguous_pattern = rf"\ufeff|[\x00-\x20&&[^{separator}\r]]++\r?\z"
    record_pattern = rf"\A(?!{ambiguous_pattern}){field_pattern}(?:{separator}{field_pattern})*+\r?\z"
    return (
        spark.read.text(path, lineSep="\n")
        .filter(~col("value").rlike(record_pattern))
        .isEmpty()
    )
