"""Queries for patent counts over time."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import trends
from patentloom.operators.filters import year_range
from patentloom.operators.ordering import union_by_name
from patentloom.operators.trends import FIRST_YEAR, LAST_YEAR
from patentloom.queries.sql_parts import PATENTS, round_half_even_sql
from patentloom.sources.store import read_tables

SUMMARY_RANGES = ((FIRST_YEAR, LAST_YEAR), (2000, 2015))


def patents_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter patents to the reporting period, 1976 to 2025."""
    patents_df = year_range(
        *read_tables(spark, data_dir, "patents"), FIRST_YEAR, LAST_YEAR
    )
    return patents_df.select("patent_id", "title", "year")


PATENTS_IN_REPORT_YEARS_SQL = (
    f"SELECT * FROM {PATENTS} WHERE year BETWEEN 1976 AND 2025"
)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year from 1976 to 2025."""
    return trends.yearly_trends(*read_tables(spark, data_dir, "patents"))


YEARLY_TRENDS_SQL = f"""
SELECT year, count(*) AS patent_count FROM ({PATENTS_IN_REPORT_YEARS_SQL})
WHERE patent_id IS NOT NULL GROUP BY year ORDER BY year
"""


def decade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per decade, with the average per active year."""
    return trends.decade_analysis(yearly_trends(spark, data_dir))


DECADE_ANALYSIS_SQL = f"""
SELECT year // 10 * 10 AS decade, sum(patent_count)::BIGINT AS patent_count,
       count(*) AS years_active, {round_half_even_sql("sum(patent_count) / count(*)", 1)} AS avg_per_year
FROM ({YEARLY_TRENDS_SQL}) GROUP BY decade ORDER BY decade
"""


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year of the yearly trend."""
    return trends.year_bounds(yearly_trends(spark, data_dir))


YEAR_BOUNDS_SQL = f"""
SELECT min(year) AS first_year, max(year) AS last_year FROM ({YEARLY_TRENDS_SQL})
"""


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly trend's year range, peak and average, overall and for 2000 to 2015."""
    yearly_df = yearly_trends(spark, data_dir)
    return union_by_name(
        trends.trend_summary(yearly_df, start, end) for start, end in SUMMARY_RANGES
    )


TREND_SUMMARY_SQL = f"""
SELECT low || '-' || high AS year_range, min(year) AS first_year, max(year) AS last_year,
       first(year ORDER BY patent_count DESC, year) AS peak_year, max(patent_count) AS peak_patents,
       (sum(patent_count) // count(*))::BIGINT AS avg_per_year, count(*) AS years_covered
FROM ({YEARLY_TRENDS_SQL})
JOIN (VALUES (1976, 2025), (2000, 2015)) ranges(low, high) ON year BETWEEN low AND high
GROUP BY low, high
"""


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each year's patent count to an index from 0 to 25, relative to the peak year."""
    return trends.trend_index(yearly_trends(spark, data_dir))


TREND_INDEX_SQL = f"""
SELECT *, trunc(patent_count / max(patent_count) OVER () * 25)::INTEGER AS trend_index
FROM ({YEARLY_TRENDS_SQL}) ORDER BY year
"""
