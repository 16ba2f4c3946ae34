"""Patent analytics on Apache Spark. Each command runs one job and prints its result."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patentloom import streaming
from patentloom.model import ID_COLUMNS, RAW_SCHEMAS, SOURCE_SCHEMAS
from patentloom.operators.extract import get_topic
from patentloom.plans import (
    checking,
    dashboard,
    deliveries,
    exports,
    extraction,
    history,
    reports,
)
from patentloom.plans.charts import chart_datasets
from patentloom.plans.cleaning import clean_files
from patentloom.plans.full_run import ingest_release, run_project, run_topic
from patentloom.plans.harmonizing import harmonize_companies
from patentloom.plans.loading import load_classifications, load_tables
from patentloom.plans.query_suite import run_query_suite, run_sql
from patentloom.plans.search import build_index, search
from patentloom.plans.staging import stage_archives
from patentloom.plans.themes import map_themes
from patentloom.queries.catalog import all_queries
from patentloom.session import build_session
from patentloom.sources.bulk import Sources, archive_paths, read_source, read_sources
from patentloom.sources.files import MissingInputError
from patentloom.sources.store import read_raw_table, read_registry

PAGES = (
    "overview",
    "inventors",
    "companies",
    "countries",
    "year_bounds",
    "trend",
    "trend_summary",
    "facets",
    "recent",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patentloom").setLevel(logging.INFO)
    try:
        spark = spark or build_session()
        if "source" in options:
            options["sources"] = _resolve_source_paths(
                spark, options["sources"], options.pop("source")
            )
        result = job(spark, **options)
    except (AnalysisException, MissingInputError, ValueError) as error:
        print(f"patentloom: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(num_rows, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's argument names match its job's parameter names."""
    parser = argparse.ArgumentParser(prog="patentloom", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_help_text(job),
            description=_help_text(job),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_source_arg(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--source",
            action="append",
            metavar="SOURCE=PATH",
            help="read a source from this archive or folder instead; may be repeated",
        )
        return subparser

    def add_date_format_arg(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--date-format",
            action="append",
            dest="date_formats",
            metavar="PATTERN",
            help="also accept dates written like this, such as MM/dd/yyyy; may be repeated",
        )
        return subparser

    def add_extract_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--cap", type=int, help="make a trial extract of this many patents"
        )
        subparser.add_argument(
            "--use", choices=("archives", "staged"), help="if the folder holds both"
        )
        return add_source_arg(add_date_format_arg(add_unassigned_arg(subparser)))

    def add_run_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--resume", action="store_true", help="skip the stages that have finished"
        )
        return add_extract_args(subparser)

    def add_unassigned_arg(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--keep-unassigned", action="store_true", help="keep ownerless patents"
        )
        return subparser

    def add_prefix_arg(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--prefix", help="a section such as C (the default) or a code such as F21"
        )
        return subparser

    add_prefix_arg(
        add_run_args(add_command("run", run_project, "sources", "output_dir"))
    )
    add_run_args(add_command("run-topic", run_topic, "name", "sources", "output_dir"))
    ingest_parser = add_command("ingest", ingest_release, "sources", "output_dir")
    add_prefix_arg(add_source_arg(add_date_format_arg(ingest_parser)))
    stage_parser = add_source_arg(
        add_command("stage", stage_archives, "sources", "output_dir")
    )
    stage_parser.add_argument(
        "--member-suffix", help="read each archive's first member ending in this"
    )
    add_prefix_arg(
        add_extract_args(
            add_command("extract", extraction.extract_by_class, "sources", "output_dir")
        )
    )
    add_extract_args(
        add_command(
            "extract-topic",
            extraction.extract_named_topic,
            "name",
            "sources",
            "output_dir",
        )
    )
    add_command("check", _check_raw_files, "raw_dir")
    add_date_format_arg(
        add_unassigned_arg(add_command("clean", clean_files, "raw_dir", "output_dir"))
    )
    load_parser = add_command("load", load_tables, "csv_dir", "store")
    load_parser.add_argument(
        "--file-prefix", help="what the files' names start with; clean_ by default"
    )
    add_command("load-classes", load_classifications, "source_dir", "store")

    add_command("query", run_query_suite, "store", "output_dir")
    sql_parser = add_command("sql", run_sql, "store", "sql")
    sql_parser.add_argument("--output-dir", help="save the result there as CSV")
    sql_parser.add_argument("--name", help="what to call the saved result")
    summary_parser = add_command(
        "summary", _write_summary_report, "store", "output_dir"
    )
    summary_parser.add_argument("--title")
    summary_parser.add_argument("--topic")
    add_command("analysis", _write_analysis_report, "store", "output_dir").add_argument(
        "--topic"
    )
    add_command("charts", chart_datasets, "store", "output_dir")
    add_command("snapshot", _create_snapshot, "store", "snapshot_dir")
    page_parser = add_command("page", _show_page, "snapshot_dir")
    page_parser.add_argument("page", choices=PAGES)
    page_parser.add_argument("--country")
    for flag in ("--top", "--start", "--end", "--year"):
        page_parser.add_argument(flag, type=int)

    add_command("export", exports.export_patent_details, "store", "output_dir")
    add_prefix_arg(
        add_command(
            "categories", exports.export_category_analysis, "source_dir", "output_dir"
        )
    )
    add_command("questions", _list_queries)
    add_command("ask", _run_query, "name", "data_dir").add_argument(
        "--output", help="save as Parquet"
    )
    add_prefix_arg(add_command("themes", map_themes, "source_dir", "output_dir"))
    add_command("firms", _resolve_firms, "registry_dir", "output_dir")
    add_command("index", _build_search_index, "source_dir", "index_dir")
    search_parser = add_command("search", search, "index_dir")
    search_parser.add_argument("searches", nargs="+")
    search_parser.add_argument(
        "--hits", type=int, help="hits per search; 100 by default"
    )
    add_command("merge", _merge_delivery, "delivery", "table")
    add_command("history", _merge_history, "delivery", "table")
    as_of_parser = add_command("as-of", history.patents_as_of, "location")
    as_of_parser.add_argument(
        "instant",
        type=_parse_timestamp,
        help="such as 2021-03-08T12:00; UTC by default",
    )

    for name, job, *inputs in [
        ("stream-topic", _stream_topic, "topic", "inbox", "source_dir"),
        ("stream-trends", _stream_trends, "inbox"),
        ("stream-deliveries", _stream_deliveries, "inbox"),
        ("stream-links", _stream_links, "inbox", "raw_dir"),
        ("stream-bridge", _stream_bridge, "inventor_inbox", "assignee_inbox"),
        ("stream-tiers", _stream_tiers, "inbox"),
    ]:
        stream_parser = add_command(name, job, *inputs, "folder")
        stream_parser.add_argument(
            "--every", help="keep polling, for example every '10 minutes'"
        )
    return parser


def _help_text(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "").replace("%", " percent")


def _resolve_source_paths(
    spark: SparkSession, archive_dir: str, overrides: Sequence[str]
) -> Sources:
    """Resolve source paths from ``SOURCE=PATH`` overrides, falling back to ``archive_dir``."""
    override_paths: dict[str, list[str]] = {}
    for source, _, path in (override.partition("=") for override in overrides):
        if not path:
            raise ValueError(f"Write --source {source} as SOURCE=PATH.")
        override_paths.setdefault(source, []).append(path)
    remaining_sources = (
        source for source in SOURCE_SCHEMAS if source not in override_paths
    )
    return override_paths | {
        source: archive_paths(spark, archive_dir, source)
        for source in remaining_sources
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _check_raw_files(spark: SparkSession, raw_dir: str) -> None:
    """Report whether the four raw files exist and contain rows; fail if not."""
    checking.check_inputs(spark, raw_dir).show(truncate=False)
    checking.require_valid_inputs(spark, raw_dir)


def _write_summary_report(spark: SparkSession, **options: str) -> DataFrame:
    """Write the summary report: totals, top rankings, country shares and the yearly trend."""
    return reports.flatten_summary(reports.summary_report(spark, **options))


def _write_analysis_report(spark: SparkSession, **options: str) -> DataFrame:
    """Write the analysis report: decades, tiers, top countries and ownership."""
    return reports.flatten_analysis(reports.analysis_report(spark, **options))


def _create_snapshot(spark: SparkSession, store: str, snapshot_dir: str) -> DataFrame:
    """Create a dashboard snapshot from a store and show its overview."""
    return dashboard.take_snapshot(spark, store, snapshot_dir).overview()


def _show_page(
    spark: SparkSession, snapshot_dir: str, page: str, **filters: object
) -> DataFrame:
    """Show one dashboard page from a snapshot."""
    page_method = getattr(dashboard.Dashboard(spark, snapshot_dir), page)
    if (
        unknown_filters := filters.keys()
        - inspect.signature(page_method).parameters.keys()
    ):
        raise ValueError(
            f"The page {page} has no filter {', '.join(sorted(unknown_filters))}."
        )
    return page_method(**filters)


def _list_queries(_spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32} {_help_text(query)}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query against a store or a directory of staged sources."""
    if name not in all_queries():
        raise ValueError(
            f"There is no question {name!r}; the command 'questions' lists them."
        )
    result_df = all_queries()[name](spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def _merge_delivery(spark: SparkSession, delivery: str, table: str) -> None:
    """Upsert a Parquet delivery of patent records into the current patents table."""
    records = spark.read.schema(SOURCE_SCHEMAS["patents"]).parquet(delivery)
    print(
        f"{deliveries.merge_delivery(spark, records, table)} patents inserted or updated"
    )


def _merge_history(spark: SparkSession, delivery: str, table: str) -> None:
    """Merge a Parquet delivery of patent records into the version history table."""
    records = spark.read.schema(SOURCE_SCHEMAS["patents"]).parquet(delivery)
    print(
        f"{history.merge_into_history(spark, records, table)} history rows inserted or updated"
    )


def _resolve_firms(
    spark: SparkSession, registry_dir: str, output_dir: str
) -> DataFrame:
    """Group registered companies into firms by name matching, and rank the firms."""
    return harmonize_companies(*read_registry(spark, registry_dir), output_dir)


def _build_search_index(spark: SparkSession, source_dir: str, index_dir: str) -> None:
    """Build a search index over the staged titles and abstracts."""
    build_index(*read_sources(spark, source_dir, "patents", "abstracts"), index_dir)


def _stream_topic(
    spark: SparkSession, topic: str, inbox: str, source_dir: str, **sink: str
) -> None:
    """Stream patent records and append those that match a named topic."""
    records = streaming.read_arrivals(spark, inbox, SOURCE_SCHEMAS["patents"])
    cpc = read_source(spark, source_dir, "cpc")
    streaming.start_topic_extract(
        records, cpc, get_topic(topic), **sink
    ).awaitTermination()


def _stream_trends(spark: SparkSession, inbox: str, **sink: str) -> None:
    """Update yearly patent counts from a stream of raw patent rows."""
    patents = streaming.read_arrivals(spark, inbox, RAW_SCHEMAS["patents"])
    streaming.start_yearly_trends(patents, **sink).awaitTermination()


def _stream_deliveries(spark: SparkSession, inbox: str, **sink: str) -> None:
    """Update the weekly delivery check from a stream of patent records."""
    records = streaming.read_arrivals(spark, inbox, SOURCE_SCHEMAS["patents"])
    streaming.start_weekly_delivery_check(records, **sink).awaitTermination()


def _stream_links(spark: SparkSession, inbox: str, raw_dir: str, **sink: str) -> None:
    """Validate, deduplicate and append a stream of links."""
    links = streaming.read_arrivals(spark, inbox, RAW_SCHEMAS["relationships"])
    entities = [read_raw_table(spark, raw_dir, name) for name in ID_COLUMNS]
    streaming.start_link_validation(links, *entities, **sink).awaitTermination()


def _stream_bridge(
    spark: SparkSession, inventor_inbox: str, assignee_inbox: str, **sink: str
) -> None:
    """Build the bridge table from separate streams of inventor links and assignee links."""
    inventor_links = streaming.read_arrivals(
        spark, inventor_inbox, SOURCE_SCHEMAS["patent_inventors"]
    )
    assignee_links = streaming.read_arrivals(
        spark, assignee_inbox, SOURCE_SCHEMAS["patent_assignees"]
    )
    streaming.start_bridge(inventor_links, assignee_links, **sink).awaitTermination()


def _stream_tiers(spark: SparkSession, inbox: str, **sink: str) -> None:
    """Update each inventor's patent count and tier from a stream of links."""
    links = streaming.read_arrivals(spark, inbox, RAW_SCHEMAS["relationships"])
    streaming.start_inventor_tiers(links, **sink).awaitTermination()
