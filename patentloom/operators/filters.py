"""Row filtering, null handling and deduplication helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from patentloom.functions import empty_as_null, tidy_country
from patentloom.functions.text import UNKNOWN_COUNTRY


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows where ``column``, cast to string, starts with ``prefix``.

    The match is case- and whitespace-sensitive.
    """
    return df.filter(col(column).cast("string").startswith(prefix))


def empties_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip would."""
    return df.withColumns(
        {name: empty_as_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def drop_incomplete(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or empty string in any ``required`` column (default: all columns)."""
    dtypes = dict(df.dtypes)
    for name in df.columns if required is None else required:
        df = df.filter(
            col(name) != "" if dtypes[name] == "string" else col(name).isNotNull()
        )
    return df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows after converting empty strings to null."""
    return empties_to_null(df).distinct()


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate like :func:`drop_duplicate_rows`, adding the occurrence count as ``copies``."""
    return empties_to_null(df).groupBy(df.columns).agg(count("*").alias("copies"))


def filter_known_countries(df: DataFrame) -> DataFrame:
    """Normalize ``country`` and drop rows where it is null, empty or ``UNKNOWN``."""
    normalized = df.withColumn("country", tidy_country("country"))
    return normalized.filter(~col("country").isin("", UNKNOWN_COUNTRY))


def year_range(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Keep rows whose ``year`` is between the optional ``start`` and ``end`` bounds, inclusive."""
    if start is not None:
        df = df.filter(col("year") >= start)
    if end is not None:
        df = df.filter(col("year") <= end)
    return df
