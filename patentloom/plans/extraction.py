"""Extract one technology topic from the bulk sources into the four raw CSV files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from patentloom.functions import as_iso_date
from patentloom.model import TABLE_NAMES, BulkSources, PatentTables
from patentloom.operators import extract
from patentloom.operators.extract import TOPICS, Topic
from patentloom.operators.ordering import union_with_label
from patentloom.plans.outputs import save_csv
from patentloom.scratch import materialize, working_folder
from patentloom.session import run_concurrently
from patentloom.sources.bulk import SourceFormat, Sources, log_read_report, open_sources
from patentloom.sources.tsv import LineReport


def extract_by_class(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    prefix: str = TOPICS["chemistry"].prefix,
    cap: int | None = None,
    keep_unassigned: bool = False,
    date_formats: Sequence[str] = (),
    use: SourceFormat | None = None,
) -> DataFrame:
    """Extract the patents matching a CPC class prefix, with their linked inventors and companies.

    ``cap`` limits the number of patents for a trial run. ``date_formats`` are accepted in addition
    to ``yyyy-MM-dd``, and ``use`` selects a directory's archives or its staged tables. Returns each
    table's row count and distinct id count, read back from the output.
    """
    topic = Topic.of_class(prefix)
    with _open_normalized_sources(spark, sources, None, date_formats, use) as tables:
        return _extract(
            spark, tables, topic, output_dir, cap, keep_unassigned, linked_only=True
        )


def extract_named_topic(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    name: str,
    cap: int | None = None,
    keep_unassigned: bool = False,
    date_formats: Sequence[str] = (),
    use: SourceFormat | None = None,
) -> DataFrame:
    """Extract a named topic by full CPC code, keeping all inventors and companies.

    Reads the first ``.tsv`` member of each archive, so other files may precede it.
    """
    topic = Topic(extract.get_topic(name).prefix, "cpc_group")
    with _open_normalized_sources(spark, sources, ".tsv", date_formats, use) as tables:
        return _extract(
            spark, tables, topic, output_dir, cap, keep_unassigned, linked_only=False
        )


@contextmanager
def _open_normalized_sources(
    spark: SparkSession,
    sources: Sources,
    member_suffix: str | None,
    date_formats: Sequence[str],
    use: SourceFormat | None,
) -> Iterator[BulkSources]:
    """Yield the sources with dates normalized to ISO format, then log the archive read report."""
    report = LineReport(spark)
    tables = open_sources(spark, sources, member_suffix, use, report)
    iso_date = as_iso_date("patent_date", date_formats)
    yield tables._replace(patents=tables.patents.withColumn("patent_date", iso_date))
    log_read_report(report)


def _extract(
    spark: SparkSession,
    sources: BulkSources,
    topic: Topic,
    output_dir: str,
    cap: int | None,
    keep_unassigned: bool,
    linked_only: bool,
) -> DataFrame:
    with working_folder(spark, "extract") as work_dir:
        patents, abstracts, patent_inventors, patent_assignees = (
            _materialize_topic_rows(spark, sources, topic, cap, work_dir)
        )
        tables = PatentTables(
            patents=extract.attach_abstracts(
                extract.patent_records(patents), abstracts
            ),
            inventors=extract.extract_inventors(
                sources.inventors,
                sources.locations,
                patent_inventors if linked_only else None,
            ),
            companies=extract.extract_companies(
                sources.assignees, patent_assignees if linked_only else None
            ),
            relationships=extract.build_relationships(
                patent_inventors, patent_assignees, keep_unassigned
            ),
        )

        def save_and_count(name: str) -> DataFrame:
            saved_df = save_csv(getattr(tables, name), output_dir, f"raw_{name}")
            return saved_df.agg(
                count("*").alias("row_count"),
                count_distinct(saved_df.columns[0]).alias("distinct_ids"),
            )

        return union_with_label(
            "table_name", run_concurrently(spark, TABLE_NAMES, save_and_count)
        )


def _materialize_topic_rows(
    spark: SparkSession,
    sources: BulkSources,
    topic: Topic,
    cap: int | None,
    work_dir: str,
) -> list[DataFrame]:
    """Materialize the topic's rows from each patent-keyed source so it is unzipped only once."""
    patent_ids = materialize(
        extract.topic_patent_ids(sources.cpc, topic, cap), work_dir
    )

    def filter_source(source_name: str) -> DataFrame:
        return materialize(
            extract.filter_to_topic(getattr(sources, source_name), patent_ids), work_dir
        )

    source_names = ["patents", "abstracts", "patent_inventors", "patent_assignees"]
    return list(run_concurrently(spark, source_names, filter_source).values())
