"""Stage the source archives as Parquet, so downstream jobs do not have to unzip them again."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.model import SOURCE_SCHEMAS
from patentloom.operators.ordering import union_with_label
from patentloom.operators.quality import compute_column_stats
from patentloom.plans.outputs import save_csv
from patentloom.session import run_concurrently
from patentloom.sources import bulk
from patentloom.sources.headers import conform_schema
from patentloom.sources.tsv import LineReport, scan_by_rules


def stage_archives(
    spark: SparkSession,
    sources: bulk.Sources,
    output_dir: str,
    member_suffix: str | None = None,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write each of the eight sources as a Parquet table, overwriting any previous run.

    Columns are matched by keyword against each archive's header and written under their canonical
    names. All rows and values are preserved, except that empty strings become null. ``columns``
    optionally maps a source to the subset of columns to stage. ``archive_report.csv`` lists each
    archive's rows and malformed lines.

    Returns the row, null, distinct value and character counts of each staged string column, for
    reconciliation with the data provider.
    """
    report = LineReport(spark)

    def read_archives(source: str) -> DataFrame:
        rules = bulk.HEADER_RULES[source] | bulk.EXTRA_HEADER_RULES.get(source, {})
        selected_columns = (columns or {}).get(source, SOURCE_SCHEMAS[source].names)
        rules = {column: rules[column] for column in selected_columns}
        paths = bulk.archive_paths(spark, sources, source)
        raw_df = scan_by_rules(spark, paths, rules, member_suffix, report)
        return conform_schema(raw_df, SOURCE_SCHEMAS[source], raw_df.columns)

    tables = run_concurrently(spark, SOURCE_SCHEMAS, read_archives)

    def stage_source(source: str) -> DataFrame:
        df = tables[source]
        path = bulk.staged_path(output_dir, source)
        df.write.parquet(path, "overwrite")
        string_schema = StructType(
            [df.schema[name] for name, dtype in df.dtypes if dtype == "string"]
        )
        return compute_column_stats(spark.read.schema(string_schema).parquet(path))

    stats_by_source = run_concurrently(spark, SOURCE_SCHEMAS, stage_source)
    bulk.log_read_report(report)
    save_csv(report.table().coalesce(1), output_dir, "archive_report")
    stats_by_table = {
        f"bulk_{source}": stats for source, stats in stats_by_source.items()
    }
    return union_with_label("source", stats_by_table).drop("position", "data_type")
