"""CPC technology classification queries over the staged sources."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import technology
from patentloom.plans.exports import export_category_analysis
from patentloom.plans.loading import load_classifications
from patentloom.queries.sql_parts import COUNTRY, KNOWN_COUNTRY, parse_date_sql
from patentloom.scratch import create_scratch_dir
from patentloom.sources.bulk import read_sources

_SECTIONS = """(
    SELECT DISTINCT patent_id, cpc_section FROM bulk_cpc
    WHERE patent_id IS NOT NULL AND regexp_full_match(cpc_section, '[A-HY]'))"""

_GRANT_YEARS = f"""(
    SELECT patent_id, year({parse_date_sql("patent_date")})::INTEGER AS year FROM bulk_patents)"""


def load_cpc_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that maps patents to CPC sections and read it back."""
    return load_classifications(spark, data_dir, create_scratch_dir(spark, "store"))


LOAD_CPC_CLASSIFICATIONS_SQL = """
SELECT DISTINCT patent_id, cpc_section FROM bulk_cpc
WHERE cpc_section <> '' AND patent_id IN (SELECT patent_id FROM bulk_patents)
"""


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chemistry patents by CPC subclass and also export the result to CSV."""
    return export_category_analysis(
        spark, data_dir, create_scratch_dir(spark, "categories")
    )


CATEGORY_ANALYSIS_SQL = f"""
WITH classed AS (
    SELECT DISTINCT patent_id, cpc_subclass FROM bulk_cpc
    WHERE starts_with(cpc_section, 'C') AND patent_id IS NOT NULL AND cpc_subclass IS NOT NULL)
SELECT cpc_subclass, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT inventor_id) AS inventor_count, count(DISTINCT assignee_id) AS company_count,
       min(year) AS first_year, max(year) AS last_year,
       patent_count / (SELECT count(DISTINCT patent_id) FROM classed) AS share
FROM classed LEFT JOIN bulk_patent_inventors USING (patent_id)
LEFT JOIN bulk_patent_assignees USING (patent_id) LEFT JOIN {_GRANT_YEARS} USING (patent_id)
GROUP BY cpc_subclass
"""


def section_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per CPC section and year, with each section's share of the yearly total."""
    return technology.section_year_trends(
        *read_sources(spark, data_dir, "cpc", "patents")
    )


SECTION_YEAR_TRENDS_SQL = f"""
SELECT cpc_section, year, count(DISTINCT patent_id) AS patent_count,
       patent_count / in_year AS year_share
FROM (SELECT *, count(DISTINCT patent_id) OVER (PARTITION BY year) AS in_year
      FROM {_SECTIONS} JOIN {_GRANT_YEARS} USING (patent_id) WHERE year BETWEEN 1976 AND 2025)
GROUP BY cpc_section, year, in_year
"""


def top_companies_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by patent count in each CPC section, including ties."""
    sources = read_sources(spark, data_dir, "cpc", "patent_assignees", "assignees")
    return technology.top_companies_per_section(*sources)


TOP_COMPANIES_PER_SECTION_SQL = f"""
SELECT cpc_section, assignee_id AS company_id, min(organization) AS company_name,
       count(DISTINCT patent_id) AS patent_count,
       (rank() OVER (PARTITION BY cpc_section ORDER BY patent_count DESC))::INTEGER AS section_rank
FROM {_SECTIONS} JOIN bulk_patent_assignees USING (patent_id)
JOIN bulk_assignees USING (assignee_id)
WHERE organization <> '' GROUP BY cpc_section, assignee_id QUALIFY section_rank <= 10
"""


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership concentration per CPC section: largest share and Herfindahl index."""
    sources = read_sources(spark, data_dir, "cpc", "patent_assignees")
    return technology.ownership_concentration(*sources)


OWNERSHIP_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT cpc_section, count(DISTINCT patent_id) AS held,
           held / sum(held) OVER (PARTITION BY cpc_section) AS share
    FROM {_SECTIONS} JOIN bulk_patent_assignees USING (patent_id)
    WHERE patent_id <> '' AND assignee_id <> '' GROUP BY cpc_section, assignee_id)
SELECT cpc_section, count(*) AS owners, sum(held)::BIGINT AS holdings,
       max(share) AS largest_share, fsum(share * share) AS herfindahl
FROM shares GROUP BY cpc_section
"""


def emerging_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPC subclass's growth from 2016-2020 to 2021-2025 relative to overall growth."""
    return technology.emerging_subclasses(
        *read_sources(spark, data_dir, "cpc", "patents")
    )


EMERGING_SUBCLASSES_SQL = f"""
WITH counts AS (
    SELECT cpc_subclass, count(DISTINCT patent_id) FILTER (year <= 2020) AS earlier,
           count(DISTINCT patent_id) FILTER (year > 2020) AS recent
    FROM bulk_cpc JOIN {_GRANT_YEARS} USING (patent_id)
    WHERE cpc_subclass IS NOT NULL AND year BETWEEN 2016 AND 2025 GROUP BY cpc_subclass),
overall AS (SELECT nullif(sum(recent), 0) / nullif(sum(earlier), 0) FROM counts)
SELECT *, recent / nullif(earlier, 0) / (FROM overall) AS momentum FROM counts
"""


def country_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the specialization index (location quotient) per country and CPC section."""
    sources = read_sources(
        spark, data_dir, "cpc", "patent_inventors", "inventors", "locations"
    )
    return technology.country_specialization(*sources)


COUNTRY_SPECIALIZATION_SQL = f"""
WITH counts AS (
    SELECT country, cpc_section, count(DISTINCT patent_id) AS patent_count
    FROM {_SECTIONS} JOIN bulk_patent_inventors USING (patent_id)
    JOIN bulk_inventors USING (inventor_id)
    JOIN (SELECT location_id, {COUNTRY} AS country FROM bulk_locations) USING (location_id)
    WHERE {KNOWN_COUNTRY} GROUP BY ALL)
SELECT *, patent_count * sum(patent_count) OVER ()
          / (sum(patent_count) OVER (PARTITION BY country)
             * sum(patent_count) OVER (PARTITION BY cpc_section)) AS specialization
FROM counts
"""


def class_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPC subclass co-occurrence and Jaccard similarity, to find related fields."""
    return technology.class_co_occurrence(*read_sources(spark, data_dir, "cpc"))


CLASS_CO_OCCURRENCE_SQL = """
WITH classed AS (
    SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS size
    FROM (SELECT DISTINCT patent_id, cpc_subclass FROM bulk_cpc WHERE patent_id IS NOT NULL))
SELECT a.cpc_subclass AS subclass_a, b.cpc_subclass AS subclass_b, count(*) AS shared_patents,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM classed a JOIN classed b USING (patent_id)
WHERE a.cpc_subclass < b.cpc_subclass GROUP BY subclass_a, subclass_b, a.size, b.size
"""
