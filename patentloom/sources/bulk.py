"""Readers for the eight bulk sources, stored as archives or as staged Parquet tables.

Jobs accept either a directory or a mapping from source name to arbitrarily named archives. In a
directory, the ``cpc`` source is the archive or archive directory ``bulk_cpc[.tsv.zip]``, the
archive under its original file name, or the staged table ``bulk_cpc.parquet``. The other sources
follow the same naming convention.
"""

import logging
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import SOURCE_SCHEMAS, BulkSources
from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.headers import HeaderRule
from patentloom.sources.tsv import LineReport, Paths, scan_by_rules

log = logging.getLogger(__name__)

Sources = str | Mapping[str, Paths]
SourceFormat = Literal["archives", "staged"]

# Original archive file names, as published by the patent office.
ARCHIVE_FILE_NAMES = {
    "cpc": "g_cpc_current.tsv.zip",
    "patents": "g_patent.tsv.zip",
    "abstracts": "g_patent_abstract.tsv.zip",
    "patent_inventors": "g_inventor_not_disambiguated.tsv.zip",
    "patent_assignees": "g_assignee_not_disambiguated.tsv.zip",
    "inventors": "g_inventor_disambiguated.tsv.zip",
    "assignees": "g_assignee_disambiguated.tsv.zip",
    "locations": "g_location_not_disambiguated.tsv.zip",
}

_PATENT_ID = HeaderRule("patent_id")

# Header matching rules for the columns that extraction requires from each source.
HEADER_RULES = {
    "cpc": {
        "patent_id": _PATENT_ID,
        "cpc_section": HeaderRule("cpc_section"),
        "cpc_group": HeaderRule("^(?=.*cpc).*(id|code|group)", position=1),
    },
    "patents": {
        "patent_id": _PATENT_ID,
        "patent_title": HeaderRule("patent_title", "title"),
        "patent_date": HeaderRule("patent_date", "date"),
    },
    "abstracts": {"patent_id": _PATENT_ID, "patent_abstract": HeaderRule("abstract")},
    "patent_inventors": {
        "patent_id": _PATENT_ID,
        "inventor_id": HeaderRule("inventor_id"),
    },
    "patent_assignees": {
        "patent_id": _PATENT_ID,
        "assignee_id": HeaderRule("assignee_id"),
    },
    "inventors": {
        "inventor_id": HeaderRule("inventor_id", position=0),
        "name_first": HeaderRule("first"),
        "name_last": HeaderRule("last"),
        "location_id": HeaderRule("location_id"),
    },
    "assignees": {
        "assignee_id": HeaderRule("assignee_id", position=0),
        "organization": HeaderRule("organization", "name", "assignee_id", position=0),
    },
    "locations": {
        "location_id": HeaderRule("location_id"),
        "country": HeaderRule("country"),
    },
}

# Header matching rules for columns that only staging retains, for cross-technology analyses.
EXTRA_HEADER_RULES = {
    "cpc": {
        "cpc_sequence": HeaderRule("sequence"),
        "cpc_subclass": HeaderRule("subclass"),
    },
    "patents": {
        "patent_type": HeaderRule("type"),
        "delivered_at": HeaderRule("delivered"),
    },
    "assignees": {"name_first": HeaderRule("first"), "name_last": HeaderRule("last")},
    "locations": {"city": HeaderRule("city")},
}


def staged_path(folder: str, source: str) -> str:
    """Return the path of a source's staged Parquet table."""
    return files.join(folder, f"bulk_{source}.parquet")


def archive_paths(spark: SparkSession, sources: Sources, source: str) -> Paths:
    """Return a source's archive paths. For a directory, include every recognized file name."""
    if not isinstance(sources, str):
        if unknown := sources.keys() - SOURCE_SCHEMAS.keys():
            raise ValueError(
                f"Unknown sources {sorted(unknown)}; use {list(SOURCE_SCHEMAS)}."
            )
        if not sources.get(source):
            raise files.MissingInputError(
                f"No archive is given for the source {source}."
            )
        return sources[source]
    if paths := _find_archives(spark, sources, source):
        return paths
    raise files.MissingInputError(
        f"{sources} has none of {_archive_names(source)}. Deliver one."
    )


def _archive_names(source: str) -> list[str]:
    return [f"bulk_{source}", f"bulk_{source}.tsv.zip", ARCHIVE_FILE_NAMES[source]]


def _find_archives(spark: SparkSession, folder: str, source: str) -> list[str]:
    paths = (files.join(folder, name) for name in _archive_names(source))
    return [path for path in paths if files.exists(spark, path)]


def read_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a staged source with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[source]).parquet(
        staged_path(folder, source)
    )


def read_sources(spark: SparkSession, folder: str, *sources: str) -> list[DataFrame]:
    """Read multiple staged sources in the given order."""
    return [read_source(spark, folder, source) for source in sources]


def open_sources(
    spark: SparkSession,
    sources: Sources,
    member_suffix: str | None = None,
    source_format: SourceFormat | None = None,
    report: LineReport | None = None,
) -> BulkSources:
    """Read all eight sources with standard column names, omitting columns missing from the input.

    If a directory contains both archives and a staged table for a source, either may be stale,
    so a ``ValueError`` is raised unless ``source_format`` is specified.
    """

    def is_staged(source: str) -> bool:
        if source_format or not isinstance(sources, str):
            return source_format == "staged" and isinstance(sources, str)
        staged_exists = files.exists(spark, staged_path(sources, source))
        if staged_exists and _find_archives(spark, sources, source):
            raise ValueError(
                f"{sources} holds {source} as archives and staged; say which to use."
            )
        return staged_exists

    def open_source(source: str) -> DataFrame:
        if is_staged(source):
            path = files.require_exists(
                spark, staged_path(sources, source), "Stage the archives first."
            )
            return spark.read.parquet(path)
        paths = archive_paths(spark, sources, source)
        return scan_by_rules(spark, paths, HEADER_RULES[source], member_suffix, report)

    return BulkSources(**run_concurrently(spark, BulkSources._fields, open_source))


def log_read_report(report: LineReport) -> None:
    """Log the line counts for each archive, at WARNING level if any line was malformed."""
    for archive, counts in report.counts().items():
        level = logging.WARNING if counts.total() > counts["rows"] else logging.INFO
        log.log(level, "%s: %s", archive, dict(counts))
