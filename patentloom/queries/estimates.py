"""Fast approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import estimates
from patentloom.sources.store import read_tables


def approx_country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patents and inventors per country, by year and overall for 1990 to 2025."""
    tables = read_tables(spark, data_dir, "patents", "inventors", "relationships")
    return estimates.approx_country_year_counts(*tables)


def approx_productivity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of patents per inventor by country, to compare with tier thresholds."""
    tables = read_tables(spark, data_dir, "inventors", "relationships")
    return estimates.approx_productivity_quantiles(*tables)


def approx_dominant_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies in at least 1% of links (heavy hitters) without ranking every company."""
    return estimates.approx_dominant_companies(
        *read_tables(spark, data_dir, "relationships")
    )


APPROX_DOMINANT_COMPANIES_SQL = """
SELECT company_id, count(*) AS link_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_relationships WHERE company_id IS NOT NULL
GROUP BY company_id QUALIFY 100 * link_rows >= total_rows
"""
