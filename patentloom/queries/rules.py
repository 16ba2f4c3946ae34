"""Queries that preview each normalization and parsing rule before running the cleaning job.

Each query lists the distinct raw values of a column (``written``), the rule's output for each
value (``read_as``) and the number of rows with that value (``row_count``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from patentloom import functions
from patentloom.plans.charts import COMPANY_LABEL_WIDTH
from patentloom.queries.sql_parts import (
    COUNTRY,
    parse_date_sql,
    strip_sql,
    title_case_sql,
    parse_year_sql,
)
from patentloom.sources.bulk import read_source
from patentloom.sources.store import read_raw_table


def profile_rule(
    df: DataFrame, column: str, rule: Callable[[str], Column]
) -> DataFrame:
    """Apply ``rule`` once per distinct ``column`` value; return ``written, row_count, read_as``."""
    counts_df = df.groupBy(col(column).alias("written")).agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn("read_as", rule("written"))


def _profile_rule_sql(table: str, column: str, rule_expr: str) -> str:
    return f"""
    SELECT {column} AS written, count(*) AS row_count, {rule_expr} AS read_as
    FROM {table} GROUP BY {column}
    """


def title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its title-cased form, to spot acronyms and formulas that lose casing."""
    return profile_rule(
        read_raw_table(spark, data_dir, "patents"), "title", functions.title_case
    )


TITLE_SPELLINGS_SQL = _profile_rule_sql("raw_patents", "title", title_case_sql("title"))


def name_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each inventor name to its trimmed form, to spot names that become empty."""
    inventors_df = read_raw_table(spark, data_dir, "inventors")
    return profile_rule(inventors_df, "name", functions.strip_whitespace)


NAME_PADDING_SQL = _profile_rule_sql("raw_inventors", "name", strip_sql("name"))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country value to its normalized country code."""
    inventors_df = read_raw_table(spark, data_dir, "inventors")
    return profile_rule(inventors_df, "country", functions.normalize_country)


COUNTRY_SPELLINGS_SQL = _profile_rule_sql(
    "raw_inventors", "country", f"coalesce({COUNTRY}, 'UNKNOWN')"
)


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw filing date to its parsed date. Cleaning drops rows that parse to null."""
    patents_df = read_raw_table(spark, data_dir, "patents")
    return profile_rule(patents_df, "filing_date", functions.parse_date)


DATE_SPELLINGS_SQL = _profile_rule_sql(
    "raw_patents", "filing_date", parse_date_sql("filing_date")
)


def year_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw year to its parsed value. Cleaning drops rows that parse to null."""
    return profile_rule(
        read_raw_table(spark, data_dir, "patents"), "year", functions.coerce_year
    )


YEAR_SPELLINGS_SQL = _profile_rule_sql("raw_patents", "year", parse_year_sql("year"))


def company_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its truncated chart label, to spot label collisions."""
    companies_df = read_raw_table(spark, data_dir, "companies")
    return profile_rule(
        companies_df,
        "name",
        lambda column: functions.short_label(column, COMPANY_LABEL_WIDTH),
    )


COMPANY_LABELS_SQL = _profile_rule_sql("raw_companies", "name", "left(name, 30)")


def inventor_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each first and last name pair in the inventor source to its full name."""
    name_groups = read_source(spark, data_dir, "inventors").groupBy(
        "name_first", "name_last"
    )
    return name_groups.agg(count("*").alias("row_count")).withColumn(
        "read_as", functions.full_name("name_first", "name_last")
    )


INVENTOR_FULL_NAMES_SQL = f"""
SELECT name_first, name_last, count(*) AS row_count,
       nullif({strip_sql("concat(name_first, ' ', name_last)")}, '') AS read_as
FROM bulk_inventors GROUP BY name_first, name_last
"""
