"""Data quality and profiling queries for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from patentloom.model import ID_COLUMNS, NOT_NULL_COLUMNS, RAW_SCHEMAS, TABLE_NAMES
from patentloom.operators import quality
from patentloom.operators.extract import TOPICS
from patentloom.operators.ordering import preview_rows, union_with_label
from patentloom.plans.cleaning import SAMPLE_ROWS
from patentloom.plans.query_suite import run_sql
from patentloom.queries.sql_parts import PATENTS, parse_date_sql, strip_sql
from patentloom.sources.bulk import open_sources
from patentloom.sources.store import open_store, read_raw_table, read_raw_tables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table."""
    return quality.table_counts(open_store(spark, data_dir)._asdict())


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n FROM raw_{table}"
    for table in TABLE_NAMES
)


def patents_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic three-row preview of the raw patents table."""
    return preview_rows(read_raw_table(spark, data_dir, "patents"), SAMPLE_ROWS)


PATENTS_PREVIEW_SQL = "SELECT * FROM raw_patents ORDER BY ALL NULLS LAST LIMIT 3"


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four raw tables: row count, column count and missing values per column."""
    tables = read_raw_tables(spark, data_dir)._asdict()
    profiles = {f"raw_{name}": quality.profile_table(df) for name, df in tables.items()}
    return union_with_label("table_name", profiles)


PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               {len(schema)} AS column_count,
               count(*) FILTER ({column} IS NULL OR {column} = '') AS missing_count
        FROM raw_{table}"""
    for table, schema in RAW_SCHEMAS.items()
    for column in schema.names
)


def declared_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique, not-null and foreign key constraint violations in the raw tables."""
    violations_df = quality.declared_key_check(read_raw_tables(spark, data_dir))
    return violations_df.withColumn("table_name", concat(lit("raw_"), "table_name"))


DECLARED_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT 'raw_{table}' AS table_name, '{key}' AS column_name, 'not_null' AS rule,
               count(*) - count({key}) AS violations FROM raw_{table}
        UNION ALL
        SELECT 'raw_{table}', '{required_column}', 'not_null', count(*) - count({required_column})
        FROM raw_{table}
        UNION ALL
        SELECT 'raw_{table}', '{key}', 'unique', count({key}) - count(DISTINCT {key})
        FROM raw_{table}
        UNION ALL
        SELECT 'raw_relationships', '{key}', 'foreign_key', count({key})
        FROM raw_relationships ANTI JOIN raw_{table} USING ({key})"""
    for table, (key, required_column) in NOT_NULL_COLUMNS.items()
)


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patent, inventor and company IDs with conflicting rows and the columns that differ."""
    conflicts = {
        f"raw_{name}": quality.conflicting_versions(
            read_raw_table(spark, data_dir, name), key
        )
        for name, key in ID_COLUMNS.items()
    }
    return union_with_label("table_name", conflicts)


def _conflicts_sql(table: str, key: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
        for column in RAW_SCHEMAS[table].names
    )
    return f"""
    SELECT 'raw_{table}' AS table_name, {key} AS id, count(*) AS row_count,
           concat_ws(',', {conflict_exprs}) AS "columns"
    FROM raw_{table} WHERE id IS NOT NULL GROUP BY id HAVING "columns" <> ''
    """


CONFLICTING_VERSIONS_SQL = " UNION ALL ".join(
    _conflicts_sql(*table_and_key) for table_and_key in ID_COLUMNS.items()
)


def chemistry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chemistry patents left after each filter from CPC classification to ranking."""
    return quality.topic_funnel(open_sources(spark, data_dir), TOPICS["chemistry"])


CHEMISTRY_FUNNEL_SQL = f"""
WITH classified AS (
    SELECT DISTINCT patent_id FROM bulk_cpc
    WHERE starts_with(cpc_section, 'C') AND patent_id IS NOT NULL),
recorded AS (FROM classified INTERSECT SELECT patent_id FROM bulk_patents),
complete AS (
    FROM recorded INTERSECT SELECT patent_id FROM bulk_patents
    WHERE patent_id <> '' AND patent_title <> '' AND {parse_date_sql("patent_date")} IS NOT NULL),
invented AS (
    FROM complete INTERSECT
    SELECT patent_id FROM bulk_patent_inventors JOIN bulk_inventors USING (inventor_id)
    WHERE inventor_id <> '' AND {strip_sql("concat(name_first, name_last)")} <> ''),
owned AS (
    FROM invented INTERSECT
    SELECT patent_id FROM bulk_patent_assignees JOIN bulk_assignees USING (assignee_id)
    WHERE assignee_id <> '' AND organization <> '')
SELECT 1 AS step, 'classified' AS hurdle, count(*) AS patents FROM classified
UNION ALL SELECT 2, 'has_record', count(*) FROM recorded
UNION ALL SELECT 3, 'has_title_and_date', count(*) FROM complete
UNION ALL SELECT 4, 'has_inventor', count(*) FROM invented
UNION ALL SELECT 5, 'has_company', count(*) FROM owned
"""


_UNLINKED_PATENTS = """
SELECT year, count(DISTINCT patent_id) AS unlinked_patents
FROM patents ANTI JOIN (SELECT DISTINCT patent_id FROM relationships) USING (patent_id)
WHERE patent_id IS NOT NULL GROUP BY year
"""


def unlinked_patents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents with no relationship rows per year, using an ad hoc SQL query.

    These patents are included in trends but not in any ranking.
    """
    return run_sql(spark, data_dir, _UNLINKED_PATENTS)


UNLINKED_PATENTS_PER_YEAR_SQL = f"""
WITH patents AS {PATENTS}, relationships AS (FROM raw_relationships) {_UNLINKED_PATENTS}
"""
