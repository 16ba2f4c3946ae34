"""Data quality checks: row counts, column profiles and key constraint validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    when,
    xxhash64,
)

from patentloom.functions import full_name
from patentloom.model import ID_COLUMNS, NOT_NULL_COLUMNS, BulkSources, PatentTables
from patentloom.operators.clean import is_complete
from patentloom.operators.extract import (
    Topic,
    company_names,
    valid_assignee_links,
    valid_inventor_links,
    patent_records,
    topic_patent_ids,
)
from patentloom.operators.filters import drop_incomplete
from patentloom.operators.joins import distinct_keys, filter_by_keys, skew_join
from patentloom.operators.ordering import union_by_name, union_with_label

_DIGEST_LENGTH = 64


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``table_name`` with its row count ``n``, including duplicates."""
    return union_with_label(
        "table_name",
        {name: table.agg(count("*").alias("n")) for name, table in tables.items()},
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's count of null or empty values, with the table's row and column counts.

    All columns are profiled in a single scan. An empty table still yields one row per column.
    """

    def profile_column(name: str, dtype: str) -> Column:
        non_missing_count = (
            count_if(col(name) != "") if dtype == "string" else count(name)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            (count("*") - non_missing_count).alias("missing_count"),
        )

    return _aggregate_to_rows(
        df, [profile_column(name, dtype) for name, dtype in df.dtypes]
    )


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(array(*aggregates).alias("rows")).select(inline("rows"))


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null, distinct and character counts.

    Long strings are compared by their SHA-256 digest, so abstracts are read but not shuffled.
    """
    cells = df.select(
        posexplode(array([col(name).cast("string") for name in df.columns])).alias(
            "index", "value"
        )
    ).withColumn("length", length("value"))
    value_key = when(col("length") < _DIGEST_LENGTH, col("value")).otherwise(
        sha2("value", 256)
    )
    value_counts = cells.groupBy("index", value_key.alias("value")).agg(
        count("*").alias("rows"), F.sum("length").alias("characters")
    )
    # Add a placeholder row per column so an empty table still lists them; counts are unaffected.
    placeholder_rows = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "index"
    )
    names, dtypes = (lit(list(labels)) for labels in zip(*df.dtypes))
    return (
        union_by_name([value_counts, placeholder_rows])
        .groupBy(
            names[col("index")].alias("column_name"),
            (col("index") + 1).cast("int").alias("position"),
            dtypes[col("index")].alias("data_type"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(isnull("value"), col("rows"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum("characters").alias("char_count"),
        )
        .fillna(0)
    )


def cleaning_audit(deduplicated: DataFrame, table_name: str) -> DataFrame:
    """Return one row with a raw table's total, distinct, and distinct complete row counts.

    ``deduplicated`` holds the table's distinct rows, with their occurrence count in ``copies``.
    """
    return deduplicated.agg(
        coalesce(F.sum("copies"), lit(0)).alias("raw_rows"),
        count("*").alias("distinct_rows"),
        count_if(is_complete(table_name)).alias("complete_rows"),
    )


def daily_counts(patents: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count distinct patents, inventors and companies per ``filing_date``."""
    patent_dates = distinct_keys(patents, "patent_id", "filing_date")
    entity_counts = (
        skew_join(relationships, patent_dates, "patent_id")
        .groupBy("filing_date")
        .agg(
            count_distinct("inventor_id").alias("inventor_count"),
            count_distinct("company_id").alias("company_count"),
        )
    )
    patent_counts = patent_dates.groupBy("filing_date").agg(
        count("*").alias("patent_count")
    )
    return patent_counts.join(entity_counts, "filing_date", "left").fillna(0)


def conflicting_versions(table: DataFrame, id_column: str) -> DataFrame:
    """Return the ids with conflicting rows, with their row count and the ``columns`` that differ.

    Such an id appears once per version in rankings and listings. Values are compared by a 64-bit
    hash to avoid shuffling text; null and the empty string count as different values.
    """

    def name_if_conflicting(name: str) -> Column:
        return when(F.min(xxhash64(name)) != F.max(xxhash64(name)), name)

    conflicting_columns = concat_ws(
        ",", *map(name_if_conflicting, table.drop(id_column).columns)
    )
    return (
        table.groupBy(col(id_column).alias("id"))
        .agg(count("*").alias("row_count"), conflicting_columns.alias("columns"))
        .filter(isnotnull("id") & (col("columns") != ""))
    )


def topic_funnel(sources: BulkSources, topic: Topic) -> DataFrame:
    """Count a topic's patents that pass each filter required for inclusion in the rankings.

    A patent needs a record with a title and a valid date, a named inventor, and an assignee that
    is an organization. Each step counts the patents that pass it and all preceding steps.
    """
    records = patent_records(sources.patents)
    named_inventors = sources.inventors.filter(
        full_name("name_first", "name_last").isNotNull()
    )
    companies = company_names(sources.assignees)
    inventor_links = valid_inventor_links(sources.patent_inventors)
    assignee_links = valid_assignee_links(sources.patent_assignees)
    funnel_steps = {
        "classified": topic_patent_ids(sources.cpc, topic),
        "has_record": records,
        "has_title_and_date": drop_incomplete(records),
        "has_inventor": filter_by_keys(inventor_links, named_inventors, "inventor_id"),
        "has_company": filter_by_keys(assignee_links, companies, "company_id"),
    }
    step_bitmasks = (
        union_by_name(
            df.select("patent_id", lit(1 << step).alias("bit"))
            for step, df in enumerate(funnel_steps.values())
        )
        .groupBy("patent_id")
        .agg(bit_or("bit").alias("cleared"))
    )

    def count_passing(step: int, step_name: str) -> Column:
        required_mask = (1 << step) - 1
        patent_count = count_if(
            col("cleared").bitwiseAND(required_mask) == required_mask
        )
        return struct(lit(step), lit(step_name), patent_count)

    step_counts = [
        count_passing(step, step_name)
        for step, step_name in enumerate(funnel_steps, start=1)
    ]
    return _aggregate_to_rows(step_bitmasks, step_counts).toDF(
        "step", "hurdle", "patents"
    )


def declared_key_check(tables: PatentTables) -> DataFrame:
    """Count violations of each declared ``not_null``, ``unique`` and ``foreign_key`` constraint.

    These constraints are not enforced on load. Values are compared as stored, so an empty string
    is not treated as null.
    """

    def check_result(
        table_name: str, column: str, rule: str, violations: Column
    ) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            coalesce(violations, lit(0)).alias("violations"),
        )

    checks = []
    for name, id_column in ID_COLUMNS.items():
        table = getattr(tables, name)
        null_checks = [
            check_result(name, column, "not_null", count_if(isnull(column)))
            for column in NOT_NULL_COLUMNS[name]
        ]
        duplicate_count = count(id_column) - count_distinct(id_column)
        checks.append(
            _aggregate_to_rows(
                table,
                [
                    *null_checks,
                    check_result(name, id_column, "unique", duplicate_count),
                ],
            )
        )

        reference_counts = (
            tables.relationships.filter(isnotnull(id_column)).groupBy(id_column).count()
        )
        orphaned_keys = reference_counts.join(
            distinct_keys(table, id_column), id_column, "left_anti"
        )
        foreign_key_check = check_result(
            "relationships", id_column, "foreign_key", F.sum("count")
        )
        checks.append(_aggregate_to_rows(orphaned_keys, [foreign_key_check]))
    return union_by_name(checks)
