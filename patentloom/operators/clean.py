"""Clean the raw working tables.

Step order affects the result. Exact duplicates and incomplete rows are dropped before text is
normalized, so rows that differ only in case are all kept and whitespace-only values become empty
strings. Inventors and companies are filtered against the raw links, not the cleaned ones.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from patentloom.functions import (
    coerce_year,
    normalize_country,
    parse_date,
    strip_whitespace,
    title_case,
)
from patentloom.model import (
    ID_COLUMNS,
    LINK_COLUMNS,
    NOT_NULL_COLUMNS,
    RAW_SCHEMAS,
    PatentTables,
)
from patentloom.operators.filters import count_duplicates, drop_duplicate_rows
from patentloom.operators.joins import filter_by_keys, flag_matches, keep_linked_or_all
from patentloom.sources.headers import conform_schema, normalize_headers

MISSING_ABSTRACT = "No abstract available"


def is_complete(table: str) -> Column:
    """Return a predicate for raw rows with all required fields. Treat a null result as false."""
    required = LINK_COLUMNS if table == "relationships" else NOT_NULL_COLUMNS[table]
    conditions = [col(name) != "" for name in required]
    if table == "patents":
        conditions += [
            parse_date("filing_date").isNotNull(),
            coerce_year("year").isNotNull(),
        ]
    return reduce(and_, conditions)


def _conform_to_raw_schema(raw: DataFrame, table: str) -> DataFrame:
    return conform_schema(normalize_headers(raw), RAW_SCHEMAS[table])


def _normalize_text(column: str) -> Column:
    return title_case(strip_whitespace(column)).alias(column)


def normalize_patents(deduplicated: DataFrame) -> DataFrame:
    """Apply the :func:`clean_patents` rules to rows that are already deduplicated."""
    return deduplicated.filter(is_complete("patents")).select(
        "patent_id",
        _normalize_text("title"),
        parse_date("filing_date").alias("filing_date"),
        coerce_year("year").alias("year"),
        coalesce(strip_whitespace("abstract"), lit(MISSING_ABSTRACT)).alias("abstract"),
    )


def filter_valid_entities(df: DataFrame, table: str, links: DataFrame) -> DataFrame:
    """Keep the complete inventor or company rows referenced by a link.

    Falls back to all complete rows if none is referenced.
    """
    complete = df.filter(is_complete(table))
    return keep_linked_or_all(
        complete, _conform_to_raw_schema(links, "relationships"), ID_COLUMNS[table]
    )


def normalize_inventors(df: DataFrame) -> DataFrame:
    """Trim and title-case inventor names and normalize their countries."""
    return df.select(
        "inventor_id",
        _normalize_text("name"),
        normalize_country("country").alias("country"),
    )


def normalize_companies(df: DataFrame) -> DataFrame:
    """Trim and title-case company names."""
    return df.select("company_id", _normalize_text("name"))


def clean_patents(raw: DataFrame) -> DataFrame:
    """Deduplicate, normalize and cast the patents that have an id, title, valid date and year.

    Patents without links are kept, and the year is not validated against the date.
    """
    return normalize_patents(
        drop_duplicate_rows(_conform_to_raw_schema(raw, "patents"))
    )


def clean_inventors(raw: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Deduplicate and normalize the inventors that have a name and are referenced by a link."""
    valid = filter_valid_entities(
        _conform_to_raw_schema(raw, "inventors"), "inventors", raw_links
    )
    return normalize_inventors(drop_duplicate_rows(valid))


def clean_companies(raw: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Deduplicate and normalize the companies that have a name and are referenced by a link."""
    valid = filter_valid_entities(
        _conform_to_raw_schema(raw, "companies"), "companies", raw_links
    )
    return normalize_companies(drop_duplicate_rows(valid))


def surviving_ids(
    patents: DataFrame, inventors: DataFrame, companies: DataFrame
) -> list[DataFrame]:
    """Return the ids of the complete rows in each of the three raw entity tables.

    A link is valid if and only if it references these ids, so links can be validated without
    normalizing or shuffling the text columns.
    """
    return [
        _conform_to_raw_schema(raw, table).filter(is_complete(table)).select(id_column)
        for raw, (table, id_column) in zip(
            (patents, inventors, companies), ID_COLUMNS.items()
        )
    ]


def enforce_references(
    links: DataFrame,
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    keep_unassigned: bool = False,
) -> DataFrame:
    """Keep links whose three foreign keys all match; ``keep_unassigned`` allows a null company."""
    links = filter_by_keys(
        filter_by_keys(links, patents, "patent_id"), inventors, "inventor_id"
    )
    if not keep_unassigned:
        return filter_by_keys(links, companies, "company_id")
    flagged = flag_matches(links, companies, "company_id", "owned")
    return flagged.filter(col("owned") | col("company_id").isNull()).drop("owned")


def clean_relationships(raw: PatentTables, keep_unassigned: bool = False) -> DataFrame:
    """Deduplicate links and keep those whose patent, inventor and company all pass cleaning."""
    links = drop_duplicate_rows(
        _conform_to_raw_schema(raw.relationships, "relationships")
    )
    valid_ids = surviving_ids(raw.patents, raw.inventors, raw.companies)
    return enforce_references(links, *valid_ids, keep_unassigned)


def rejected_links(raw: PatentTables) -> DataFrame:
    """Return the distinct links dropped by cleaning.

    ``reason`` is the first check that failed and ``copies`` is the number of occurrences.
    """
    patents, inventors, companies = surviving_ids(
        raw.patents, raw.inventors, raw.companies
    )
    links = count_duplicates(_conform_to_raw_schema(raw.relationships, "relationships"))
    links = flag_matches(links, patents, "patent_id", "has_patent")
    links = flag_matches(links, inventors, "inventor_id", "has_inventor")
    links = flag_matches(links, companies, "company_id", "has_company")
    reason = (
        when(is_complete("relationships").isNull(), "missing_id")
        .when(~col("has_patent"), "no_patent")
        .when(~col("has_inventor"), "no_inventor")
        .when(~col("has_company"), "no_company")
    )
    return links.select(*LINK_COLUMNS, reason.alias("reason"), "copies").dropna(
        subset="reason"
    )
