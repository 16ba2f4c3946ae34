"""Queries on company rankings, portfolios and growth."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import companies
from patentloom.plans.harmonizing import harmonize_companies
from patentloom.queries.sql_parts import INVENTORS, KNOWN_COUNTRY, PATENTS
from patentloom.scratch import create_scratch_dir
from patentloom.sources.store import read_registry, read_tables

COMPANY_ORDER = "patent_count DESC, company_id, name NULLS LAST"

COMPANY_COUNTS = """(
    SELECT company_id, name, count(DISTINCT patent_id) AS patent_count
    FROM raw_relationships JOIN raw_companies USING (company_id)
    GROUP BY ALL HAVING patent_count > 0)"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by patent count."""
    tables = read_tables(spark, data_dir, "companies", "relationships")
    return companies.top_companies(companies.company_patent_counts(*tables))


TOP_COMPANIES_SQL = f"""
SELECT name AS company_name, patent_count FROM {COMPANY_COUNTS} ORDER BY {COMPANY_ORDER} LIMIT 20
"""


def corporate_vs_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patents linked with and without a company."""
    return companies.corporate_vs_independent(
        *read_tables(spark, data_dir, "relationships")
    )


CORPORATE_VS_INDEPENDENT_SQL = """
SELECT if(company_id IS NULL, 'Independent', 'Corporate') AS inventor_type,
       count(DISTINCT patent_id) AS patents
FROM raw_relationships GROUP BY ALL ORDER BY inventor_type
"""


def company_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's patents, co-owned patents, inventors, countries and active years."""
    tables = read_tables(spark, data_dir, "patents", "inventors", "relationships")
    return companies.company_portfolios(*tables)


COMPANY_PORTFOLIOS_SQL = f"""
WITH links AS (
    SELECT *, count(DISTINCT company_id) OVER (PARTITION BY patent_id) AS owners
    FROM raw_relationships WHERE patent_id IS NOT NULL AND company_id IS NOT NULL)
SELECT company_id, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT patent_id) FILTER (owners > 1) AS co_owned_count,
       count(DISTINCT inventor_id) AS inventor_count,
       count(DISTINCT country) FILTER ({KNOWN_COUNTRY}) AS country_count,
       min(year) AS first_year, max(year) AS last_year
FROM links LEFT JOIN {PATENTS} USING (patent_id) LEFT JOIN {INVENTORS} USING (inventor_id)
GROUP BY company_id
"""


def company_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly patent count, year-over-year change and running total.

    Gaps between a company's first and last year are filled with zero counts.
    """
    return companies.company_yearly_growth(
        *read_tables(spark, data_dir, "patents", "relationships")
    )


COMPANY_YEARLY_GROWTH_SQL = f"""
WITH counts AS (
    SELECT company_id, year, count(DISTINCT patent_id) AS n
    FROM raw_relationships JOIN {PATENTS} USING (patent_id)
    WHERE company_id IS NOT NULL AND year BETWEEN 1976 AND 2025 GROUP BY ALL),
years AS (
    SELECT company_id, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM counts GROUP BY company_id)
SELECT company_id, year, coalesce(n, 0) AS patent_count,
       patent_count - lag(patent_count) OVER history AS yearly_change,
       (sum(patent_count) OVER history)::BIGINT AS running_total
FROM years LEFT JOIN counts USING (company_id, year)
WINDOW history AS (PARTITION BY company_id ORDER BY year)
"""


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in an inventor's primary company, with the year and both companies."""
    return companies.inventor_moves(
        *read_tables(spark, data_dir, "patents", "relationships")
    )


INVENTOR_MOVES_SQL = f"""
WITH counts AS (
    SELECT inventor_id, year, company_id, count(DISTINCT patent_id) AS n
    FROM raw_relationships JOIN {PATENTS} USING (patent_id)
    WHERE inventor_id IS NOT NULL AND company_id IS NOT NULL AND year BETWEEN 1976 AND 2025
    GROUP BY ALL),
main AS (
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY inventor_id, year ORDER BY n DESC, company_id) = 1)
SELECT inventor_id, year, lag(year) OVER career AS previous_year,
       lag(company_id) OVER career AS from_company, company_id AS to_company
FROM main WINDOW career AS (PARTITION BY inventor_id ORDER BY year)
QUALIFY from_company <> to_company
"""


def harmonize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company in the registry to its canonical firm, with that firm's patent count."""
    return harmonize_companies(
        *read_registry(spark, data_dir), create_scratch_dir(spark, "firms")
    )
