"""Patent counts over time.

:func:`yearly_trends` aggregates patents to one row per year. The summaries take that as input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, struct

from patentloom.functions import decade_of, rounded_ratio
from patentloom.operators.filters import year_range
from patentloom.operators.joins import distinct_keys

# Default year range for reports.
FIRST_YEAR = 1976
LAST_YEAR = 2025


def patent_years(
    patents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Return distinct ``patent_id, year`` in a range. Conflicting rows can yield several years."""
    return distinct_keys(year_range(patents, start, end), "patent_id", "year")


def year_span_per_patent(patents: DataFrame) -> DataFrame:
    """Return each patent's ``first_year`` and ``last_year`` over all rows, with no range filter."""
    return patents.groupBy("patent_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def count_per_year(
    patents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Compute :func:`yearly_trends` without sorting, for batch or streaming input."""
    patents_in_range = year_range(patents.filter(isnotnull("patent_id")), start, end)
    return patents_in_range.groupBy("year").agg(count("*").alias("patent_count"))


def yearly_trends(
    patents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Count patent rows per year, including duplicates. Years without patents are omitted."""
    return count_per_year(patents, start, end).orderBy("year")


def decade_analysis(yearly_counts: DataFrame) -> DataFrame:
    """Count patents per decade, averaging over the years that have patents rather than all ten."""
    patent_count = F.sum("patent_count")
    years_active = count("*")
    return (
        yearly_counts.groupBy(decade_of("year").alias("decade"))
        .agg(
            patent_count.alias("patent_count"),
            years_active.alias("years_active"),
            rounded_ratio(patent_count, years_active, 1).alias("avg_per_year"),
        )
        .orderBy("decade")
    )


def year_bounds(yearly_counts: DataFrame) -> DataFrame:
    """Return the first and last year of the trend, which bound the selectable year range."""
    return yearly_counts.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def trend_summary(
    yearly_counts: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Return the trend's bounds, peak and mean (rounded down) in a range; empty if it has no data.

    If several years tie for the peak, the earliest is reported.
    """
    return (
        year_range(yearly_counts, start, end)
        .groupBy(lit(f"{start}-{end}").alias("year_range"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            max_by("year", struct("patent_count", -col("year"))).alias("peak_year"),
            F.max("patent_count").alias("peak_patents"),
            expr("sum(patent_count) div count(*)").alias("avg_per_year"),
            count("*").alias("years_covered"),
        )
    )


def trend_index(yearly_counts: DataFrame, scale: int = 25) -> DataFrame:
    """Normalize each year's count so the peak year equals ``scale``, truncating to an integer."""
    peak_count = F.max("patent_count").over(Window.partitionBy())
    index = (col("patent_count") / peak_count * scale).cast("int")
    return yearly_counts.withColumn("trend_index", index).orderBy("year")
