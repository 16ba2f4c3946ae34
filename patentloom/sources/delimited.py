"""Lossless reading and writing of CSV files with a header row.

A path is a single file or a directory of part files with the same header. Fields are double-quoted
where needed and embedded quotes are doubled; backslash is not an escape character.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.sources import files
from patentloom.sources.headers import conform_schema, normalize_headers
from patentloom.sources.splitting import has_one_record_per_line, max_partition_bytes

# Multiline CSV is not splittable (one task per file), so keep output part files small.
ROWS_PER_FILE = 500_000

_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
_ESTIMATED_COMPRESSION_RATIO = 4


def estimate_uncompressed_bytes(spark: SparkSession, path: str) -> int:
    """Estimate the uncompressed size of a file or a directory of part files."""
    return sum(
        files.size_in_bytes(spark, part)
        * (_ESTIMATED_COMPRESSION_RATIO if part.endswith(_COMPRESSED_EXTENSIONS) else 1)
        for part in files.list_children(spark, path)
    )


def scan_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as string columns with the original headers. Empty input yields no columns.

    Large files are split across tasks unless they contain multiline records. A part file with a
    mismatched header fails the read instead of being parsed incorrectly.
    """
    max_file_size = max(files.file_sizes(spark, path), default=0)
    if not max_file_size:
        return spark.range(0).select()
    split_by_line = max_file_size > max_partition_bytes(
        spark
    ) and has_one_record_per_line(spark, path, ",")
    return spark.read.csv(
        path, header=True, escape='"', multiLine=not split_by_line, enforceSchema=False
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with lowercased, trimmed headers, as strings or cast to ``schema`` by column name.

    Types are not inferred, so ``007`` keeps its leading zeros and ``NA`` remains a country code.
    Only empty fields and ``null_tokens`` are read as null.
    """
    df = normalize_headers(scan_raw_csv(spark, path))
    if null_tokens:
        df = df.replace(list(null_tokens), None)
    return conform_schema(df, schema) if schema else df


def sink_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a directory of CSV part files with headers, overwriting any existing output.

    Sort order is preserved when the part files are read in name order. An empty DataFrame produces
    a header-only file. Output written with ``compression``, such as ``gzip``, is decompressed
    transparently on read.
    """
    df.write.mode("overwrite").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, compression=compression)
