"""Queries on patent output by country."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import countries
from patentloom.operators.filters import filter_known_countries
from patentloom.operators.trends import LAST_YEAR
from patentloom.plans.dashboard import OVERVIEW_SLICES
from patentloom.queries.sql_parts import (
    COUNTRY_LINKS,
    INVENTORS,
    KNOWN_COUNTRY,
    PATENTS,
    round_half_even_sql,
)
from patentloom.sources.store import read_tables

COUNTRY_ORDER = "patent_count DESC, country DESC"

_COUNTRY_YEARS = f"""(
    SELECT year, country, count(DISTINCT patent_id) AS patents
    FROM {COUNTRY_LINKS} JOIN {PATENTS} USING (patent_id) GROUP BY ALL)"""


def _load_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_totals(
        *read_tables(spark, data_dir, "inventors", "relationships")
    )


def inventors_in_known_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventor rows with a known country, with the country code normalized."""
    return filter_known_countries(*read_tables(spark, data_dir, "inventors"))


INVENTORS_IN_KNOWN_COUNTRIES_SQL = f"SELECT * FROM {INVENTORS} WHERE {KNOWN_COUNTRY}"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by patent count, with their inventor counts."""
    return countries.top_countries(_load_country_totals(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
SELECT country, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT inventor_id) AS inventor_count
FROM {COUNTRY_LINKS} GROUP BY country ORDER BY {COUNTRY_ORDER} LIMIT 20
"""


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 countries' shares of their combined total, as fraction and percentage."""
    return countries.country_share(_load_country_totals(spark, data_dir))


COUNTRY_SHARE_SQL = f"""
SELECT country, patent_count AS patents, inventor_count AS inventors,
       {round_half_even_sql("fraction", 4)} AS share, {round_half_even_sql("fraction * 100", 2)} AS share_pct
FROM (SELECT *, patent_count / sum(patent_count) OVER () AS fraction FROM ({TOP_COUNTRIES_SQL}))
ORDER BY {COUNTRY_ORDER}
"""


def country_share_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top eight countries' percentages of their total, for the overview pie chart."""
    return countries.country_share(
        _load_country_totals(spark, data_dir), OVERVIEW_SLICES
    ).drop("share")


COUNTRY_SHARE_PCT_SQL = f"""
WITH slices AS (FROM ({TOP_COUNTRIES_SQL}) ORDER BY {COUNTRY_ORDER} LIMIT 8)
SELECT country, patent_count AS patents, inventor_count AS inventors,
       {round_half_even_sql("fraction * 100", 2)} AS share_pct
FROM (SELECT *, patent_count / sum(patent_count) OVER () AS fraction FROM slices)
ORDER BY {COUNTRY_ORDER}
"""


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country chart's slices: the top eight countries, and the next two as "Other"."""
    return countries.country_distribution(_load_country_totals(spark, data_dir)).drop(
        "position"
    )


COUNTRY_DISTRIBUTION_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY {COUNTRY_ORDER}) AS place FROM ({TOP_COUNTRIES_SQL})),
slices AS (
    SELECT country, patent_count FROM placed WHERE place <= 8
    UNION ALL
    SELECT 'Other', sum(patent_count)::BIGINT FROM placed
    WHERE place IN (9, 10) HAVING count(*) > 0)
SELECT country, patent_count, {round_half_even_sql("fraction * 100", 1)} AS pct
FROM (SELECT *, patent_count / sum(patent_count) OVER () AS fraction FROM slices)
ORDER BY country = 'Other', {COUNTRY_ORDER}
"""


def country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents by year and country since 1990."""
    tables = read_tables(spark, data_dir, "patents", "inventors", "relationships")
    return countries.country_year_counts(*tables)


COUNTRY_YEAR_COUNTS_SQL = f"""
SELECT * FROM {_COUNTRY_YEARS} WHERE year BETWEEN 1990 AND 2025
ORDER BY year, patents DESC, country DESC
"""


def leading_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by patent count since 1990."""
    return countries.leading_countries(country_year_counts(spark, data_dir))


LEADING_COUNTRIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(patents) DESC, country))::INTEGER AS position,
       country, sum(patents)::BIGINT AS patents
FROM ({COUNTRY_YEAR_COUNTS_SQL}) GROUP BY country ORDER BY 1 LIMIT 5
"""


def innovation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly patent counts for the top five countries since 1990."""
    return countries.innovation_trends(country_year_counts(spark, data_dir))


INNOVATION_TRENDS_SQL = f"""
SELECT * FROM ({COUNTRY_YEAR_COUNTS_SQL})
WHERE country IN (SELECT country FROM ({LEADING_COUNTRIES_SQL}))
ORDER BY year, patents DESC, country DESC
"""


def forecast_country_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's yearly patent count for the next three years.

    Uses a linear regression over the last ten years.
    """
    tables = read_tables(spark, data_dir, "patents", "inventors", "relationships")
    year_range = (LAST_YEAR - 9, LAST_YEAR)
    by_country_year = countries.country_year_counts(*tables, *year_range)
    return countries.forecast_country_output(by_country_year, *year_range)


FORECAST_COUNTRY_OUTPUT_SQL = f"""
WITH counts AS (FROM {_COUNTRY_YEARS} WHERE year BETWEEN 2016 AND 2025),
grid AS (SELECT country, unnest(generate_series(2016, 2025)) AS year FROM counts GROUP BY country),
lines AS (
    SELECT country, regr_slope(coalesce(patents, 0), year) AS rise,
           regr_intercept(coalesce(patents, 0), year) AS intercept
    FROM grid LEFT JOIN counts USING (country, year) GROUP BY country)
SELECT country, year, round(rise, 4) + 0 AS slope,
       round(greatest(intercept + rise * year, 0), 4) AS forecast
FROM (SELECT *, unnest([2026, 2027, 2028]) AS year FROM lines)
"""


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-invented patents of each pair of countries."""
    tables = read_tables(spark, data_dir, "inventors", "relationships")
    return countries.country_collaboration(*tables)


COUNTRY_COLLABORATION_SQL = f"""
WITH links AS {COUNTRY_LINKS}
SELECT a.country AS country_a, b.country AS country_b, count(DISTINCT patent_id) AS shared_patents
FROM links a JOIN links b USING (patent_id)
WHERE a.country < b.country AND a.inventor_id <> b.inventor_id GROUP BY ALL
"""


def fractional_country_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional patent counts by country.

    Each patent is split among its inventors' countries to avoid double counting.
    """
    tables = read_tables(spark, data_dir, "inventors", "relationships")
    return countries.fractional_country_credit(*tables)


FRACTIONAL_COUNTRY_CREDIT_SQL = f"""
SELECT country, count(DISTINCT patent_id) AS whole_patents,
       fsum(1 / team / homes) AS fractional_patents
FROM (SELECT *, count(DISTINCT inventor_id) OVER (PARTITION BY patent_id) AS team,
             count(*) OVER (PARTITION BY patent_id, inventor_id) AS homes
      FROM {COUNTRY_LINKS})
GROUP BY country
"""
