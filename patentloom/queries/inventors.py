"""Inventor ranking and productivity queries."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import inventors
from patentloom.queries.sql_parts import (
    INVENTORS,
    KNOWN_COUNTRY,
    TIER,
    round_half_even_sql,
)
from patentloom.sources.store import read_tables

INVENTOR_ORDER = "patent_count DESC, inventor_id, name NULLS LAST, country NULLS LAST"

INVENTOR_COUNTS = f"""(
    SELECT inventor_id, name, country, count(DISTINCT patent_id) AS patent_count
    FROM raw_relationships JOIN {INVENTORS} USING (inventor_id)
    GROUP BY ALL HAVING patent_count > 0)"""

_INVENTOR_RANKS = f"""(
    SELECT *, rank() OVER (ORDER BY patent_count DESC) AS overall_rank,
           (dense_rank() OVER (ORDER BY patent_count DESC))::INTEGER AS dense_rank,
           (ntile(4) OVER (ORDER BY {INVENTOR_ORDER}))::INTEGER AS quartile,
           sum(patent_count) OVER () AS credited
    FROM {INVENTOR_COUNTS})"""


def _load_inventor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "inventors", "relationships")
    return inventors.inventor_patent_counts(*tables)


def top_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inventors by patent count."""
    return inventors.top_inventors(_load_inventor_counts(spark, data_dir))


TOP_INVENTORS_SQL = f"""
SELECT name AS inventor_name, country, patent_count
FROM {INVENTOR_COUNTS} ORDER BY {INVENTOR_ORDER} LIMIT 20
"""


def top_inventor_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top inventor per country, including ties, limited to 30 rows."""
    return inventors.top_inventor_per_country(_load_inventor_counts(spark, data_dir))


TOP_INVENTOR_PER_COUNTRY_SQL = f"""
SELECT country, name AS inventor_name, patent_count,
       (rank() OVER (PARTITION BY country ORDER BY patent_count DESC))::INTEGER AS country_rank
FROM {INVENTOR_COUNTS} WHERE {KNOWN_COUNTRY} QUALIFY country_rank = 1
ORDER BY patent_count DESC, country, inventor_id, name NULLS LAST LIMIT 30
"""


def inventor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 inventors with their overall ranks, quartile and percentage of total."""
    return inventors.inventor_rankings(_load_inventor_counts(spark, data_dir))


INVENTOR_RANKINGS_SQL = f"""
SELECT name AS inventor_name, country, patent_count, overall_rank::INTEGER AS overall_rank,
       dense_rank, quartile, ((100000 * patent_count // credited + 5) // 10) / 100 AS pct_of_total
FROM {_INVENTOR_RANKS} ORDER BY {INVENTOR_ORDER} LIMIT 30
"""


def inventor_rankings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks, quartile and percentage of total for every inventor."""
    return inventors.inventor_rankings_full(_load_inventor_counts(spark, data_dir))


INVENTOR_RANKINGS_FULL_SQL = f"""
SELECT * EXCLUDE (credited), 100 * patent_count / credited AS pct_of_total FROM {_INVENTOR_RANKS}
"""


def inventor_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patent count and productivity tier of each inventor with at least one patent."""
    return inventors.inventor_productivity(_load_inventor_counts(spark, data_dir))


INVENTOR_PRODUCTIVITY_SQL = f"""
SELECT *, {TIER} AS tier FROM {INVENTOR_COUNTS} ORDER BY {INVENTOR_ORDER}
"""


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventor and patent counts by productivity tier."""
    return inventors.tier_summary(_load_inventor_counts(spark, data_dir))


TIER_SUMMARY_SQL = f"""
SELECT {TIER} AS tier, count(*) AS inventor_count, sum(patent_count)::BIGINT AS total_patents,
       {round_half_even_sql("sum(patent_count) / count(*)", 2)} AS avg_patents
FROM {INVENTOR_COUNTS} GROUP BY tier ORDER BY tier
"""
