"""Queries that clean the raw working tables, covering each table and each cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import RAW_SCHEMAS, STORE_SCHEMAS
from patentloom.operators import clean, filters, joins
from patentloom.plans.exports import quarantine_links
from patentloom.plans.outputs import csv_path
from patentloom.queries.sql_parts import (
    COMPLETE_PATENT,
    COUNTRY,
    parse_date_sql,
    strip_sql,
    title_case_sql,
    parse_year_sql,
)
from patentloom.scratch import create_scratch_dir
from patentloom.sources.delimited import scan_csv, sink_csv
from patentloom.sources.headers import conform_schema
from patentloom.sources.store import read_raw_table, read_raw_tables


def _distinct_rows_sql(table: str) -> str:
    return f"SELECT DISTINCT nullif(COLUMNS(*), '') AS \"\\0\" FROM {table}"


def typed_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw patents to the store schema's column order and types."""
    return conform_schema(
        read_raw_table(spark, data_dir, "patents"), STORE_SCHEMAS["patents"]
    )


TYPED_PATENTS_SQL = f"""
SELECT patent_id, title, abstract, {parse_date_sql("filing_date")} AS filing_date,
       {parse_year_sql("year")} AS year
FROM raw_patents
"""


def distinct_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the raw patents, with no other cleaning."""
    return filters.drop_duplicate_rows(read_raw_table(spark, data_dir, "patents"))


DISTINCT_PATENTS_SQL = _distinct_rows_sql("raw_patents")


def complete_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw links that have a patent, inventor and company ID."""
    return filters.drop_incomplete(read_raw_table(spark, data_dir, "relationships"))


COMPLETE_LINKS_SQL = """
SELECT * FROM raw_relationships WHERE patent_id <> '' AND inventor_id <> '' AND company_id <> ''
"""


def linked_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inventors referenced by a link, or all inventors if none are referenced."""
    inventors = read_raw_table(spark, data_dir, "inventors")
    links = read_raw_table(spark, data_dir, "relationships")
    return joins.keep_linked_or_all(inventors, links, "inventor_id")


def _linked_or_all_sql(table: str, id_column: str) -> str:
    is_linked = f"{id_column} IN (SELECT {id_column} FROM raw_relationships)"
    return f"SELECT * FROM {table} WHERE {is_linked} OR NOT EXISTS (FROM {table} WHERE {is_linked})"


LINKED_INVENTORS_SQL = _linked_or_all_sql("raw_inventors", "inventor_id")


def resolvable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw links with valid foreign keys, including links of unassigned patents."""
    raw = read_raw_tables(spark, data_dir)
    return clean.enforce_references(
        raw.relationships,
        raw.patents,
        raw.inventors,
        raw.companies,
        keep_unassigned=True,
    )


RESOLVABLE_LINKS_SQL = """
SELECT * FROM raw_relationships
WHERE patent_id IN (SELECT patent_id FROM raw_patents)
  AND inventor_id IN (SELECT inventor_id FROM raw_inventors)
  AND (company_id IS NULL OR company_id IN (SELECT company_id FROM raw_companies))
"""


def clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and incomplete patents, normalize text, and parse the date and year."""
    return clean.clean_patents(read_raw_table(spark, data_dir, "patents"))


CLEAN_PATENTS_SQL = f"""
SELECT patent_id, {strip_sql(title_case_sql("title"))} AS title,
       {parse_date_sql("filing_date")} AS filing_date, {parse_year_sql("year")} AS year,
       coalesce({strip_sql("abstract")}, 'No abstract available') AS abstract
FROM ({DISTINCT_PATENTS_SQL} WHERE {COMPLETE_PATENT})
"""


def clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the linked inventors that have a name, and normalize names and countries."""
    links = read_raw_table(spark, data_dir, "relationships")
    return clean.clean_inventors(read_raw_table(spark, data_dir, "inventors"), links)


CLEAN_INVENTORS_SQL = f"""
WITH complete AS ({_distinct_rows_sql("raw_inventors")} WHERE inventor_id <> '' AND name <> '')
SELECT inventor_id, {strip_sql(title_case_sql("name"))} AS name,
       coalesce({COUNTRY}, 'UNKNOWN') AS country
FROM ({_linked_or_all_sql("complete", "inventor_id")})
"""


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the linked companies that have a name, and normalize names."""
    links = read_raw_table(spark, data_dir, "relationships")
    return clean.clean_companies(read_raw_table(spark, data_dir, "companies"), links)


CLEAN_COMPANIES_SQL = f"""
WITH complete AS ({_distinct_rows_sql("raw_companies")} WHERE company_id <> '' AND name <> '')
SELECT company_id, {strip_sql(title_case_sql("name"))} AS name
FROM ({_linked_or_all_sql("complete", "company_id")})
"""


def clean_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete links whose patent, inventor and company pass cleaning."""
    return clean.clean_relationships(read_raw_tables(spark, data_dir))


_HAS_PATENT = (
    f"patent_id IN (SELECT patent_id FROM raw_patents WHERE {COMPLETE_PATENT})"
)
_HAS_INVENTOR = f"inventor_id IN (SELECT inventor_id FROM ({CLEAN_INVENTORS_SQL}))"
_HAS_COMPANY = f"company_id IN (SELECT company_id FROM ({CLEAN_COMPANIES_SQL}))"

CLEAN_RELATIONSHIPS_SQL = f"""
SELECT DISTINCT * FROM raw_relationships WHERE {_HAS_PATENT} AND {_HAS_INVENTOR} AND {_HAS_COMPANY}
"""


def quarantine_bad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links rejected by cleaning to a quarantine table, with the rejection reason."""
    return quarantine_links(
        read_raw_tables(spark, data_dir), create_scratch_dir(spark, "quarantine")
    )


QUARANTINE_BAD_LINKS_SQL = f"""
WITH links AS (SELECT nullif(COLUMNS(*), '') AS "\\0" FROM raw_relationships),
judged AS (
    SELECT *, CASE WHEN patent_id IS NULL OR inventor_id IS NULL OR company_id IS NULL
                        THEN 'missing_id'
                   WHEN NOT {_HAS_PATENT} THEN 'no_patent'
                   WHEN NOT {_HAS_INVENTOR} THEN 'no_inventor'
                   WHEN NOT {_HAS_COMPANY} THEN 'no_company' END AS reason
    FROM links)
SELECT *, count(*) AS copies FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw patents to CSV and read them back as the next stage would.

    Values are preserved, except that empty strings become null.
    """
    path = csv_path(create_scratch_dir(spark, "handover"), "raw_patents")
    sink_csv(read_raw_table(spark, data_dir, "patents"), path)
    return scan_csv(spark, path, RAW_SCHEMAS["patents"])


CSV_ROUND_TRIP_SQL = """SELECT nullif(COLUMNS(*), '') AS "\\0" FROM raw_patents"""
