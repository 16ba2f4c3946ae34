"""Extract the four raw tables for one technology topic from the bulk sources.

Extraction filters and reshapes but does not clean, so duplicate rows are kept and fan out in joins.
Empty strings are treated as null. Each function documents its fallback for missing source columns.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from patentloom.functions import empty_as_null, full_name, parse_date
from patentloom.model import LINK_COLUMNS
from patentloom.operators.filters import drop_incomplete, empties_to_null, filter_prefix
from patentloom.operators.joins import (
    skew_left_join,
    filter_by_keys,
    filter_linked_entities,
    skew_join,
)


class Topic(NamedTuple):
    """A filter for patents with a CPC code in ``code_column`` that starts with ``prefix``."""

    prefix: str
    code_column: str

    @classmethod
    def of_class(cls, prefix: str) -> "Topic":
        """Create a topic from a CPC section letter or a longer code prefix such as ``C07``."""
        return cls(prefix, "cpc_section" if len(prefix) <= 1 else "cpc_group")


# Predefined topics: CPC section C is chemistry and metallurgy, class F21 is lighting.
TOPICS = {"chemistry": Topic.of_class("C"), "lighting": Topic.of_class("F21")}

# The number of patents in a trial extract.
TRIAL_SAMPLE_SIZE = 5_000


def get_topic(name: str) -> Topic:
    """Look up a topic in :data:`TOPICS`, raising ``ValueError`` for an unknown name."""
    if name not in TOPICS:
        raise ValueError(f"Unknown topic {name!r}; choose one of {sorted(TOPICS)}.")
    return TOPICS[name]


def topic_patent_ids(cpc: DataFrame, topic: Topic, cap: int | None = None) -> DataFrame:
    """Return the distinct ``patent_id`` values for a topic.

    ``cap`` limits the result to the first ids in lexicographic order, giving a deterministic trial
    sample regardless of source ordering or partitioning.
    """
    matching = filter_prefix(cpc, topic.code_column, topic.prefix)
    ids = matching.filter(col("patent_id").isNotNull()).select("patent_id").distinct()
    return ids if cap is None else ids.orderBy("patent_id").limit(cap)


def patent_records(patents: DataFrame, *extra_columns: str) -> DataFrame:
    """Map source records to ``patent_id, title, filing_date, year``; invalid dates become null."""
    filing_date = parse_date("patent_date")
    return patents.select(
        "patent_id",
        empty_as_null("patent_title").alias("title"),
        filing_date.alias("filing_date"),
        year(filing_date).alias("year"),
        *extra_columns,
    )


def attach_abstracts(patents: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Left join ``abstract`` onto patents, giving one row per abstract and null if there is none.

    If the source lacks a required column, ``abstract`` defaults to an empty string.
    """
    if not _has_columns(abstracts, "patent_id", "patent_abstract"):
        return patents.withColumn("abstract", lit(""))
    texts = abstracts.select(
        "patent_id", empty_as_null("patent_abstract").alias("abstract")
    )
    return skew_left_join(patents, drop_incomplete(texts, ["patent_id"]), "patent_id")


def attach_country(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join ``country`` onto inventors, giving one row per location match and null if none.

    If either source lacks a required column, ``country`` defaults to ``Unknown``.
    """
    if not (
        _has_columns(inventors, "location_id")
        and _has_columns(locations, "location_id", "country")
    ):
        return inventors.withColumn("country", lit("Unknown"))
    countries = locations.select(
        "location_id", empty_as_null("country").alias("country")
    )
    return skew_join(
        inventors, drop_incomplete(countries, ["location_id"]), "location_id", "left"
    )


def filter_to_topic(source: DataFrame, patent_ids: DataFrame) -> DataFrame:
    """Keep the source rows whose ``patent_id`` is in the topic's ``patent_ids``."""
    return filter_by_keys(source, drop_incomplete(patent_ids), "patent_id")


def extract_patents(
    patents: DataFrame, abstracts: DataFrame, ids: DataFrame
) -> DataFrame:
    """Build the raw patents table for ``ids``, keeping rows with a missing title or date."""
    return attach_abstracts(
        patent_records(filter_to_topic(patents, ids)), filter_to_topic(abstracts, ids)
    )


def extract_inventors(
    inventors: DataFrame, locations: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Build the raw inventors table, limited to those referenced by ``links`` if provided.

    If the source lacks either name column, the name falls back to the id.
    """
    if links is not None:
        inventors = filter_linked_entities(inventors, links, "inventor_id")
    inventor_id = empty_as_null("inventor_id")
    has_names = _has_columns(inventors, "name_first", "name_last")
    name = full_name("name_first", "name_last") if has_names else inventor_id
    return attach_country(inventors, locations).select(
        inventor_id.alias("inventor_id"), name.alias("name"), "country"
    )


def company_names(assignees: DataFrame) -> DataFrame:
    """Return ``company_id, name`` for assignees that are organizations rather than individuals."""
    return drop_incomplete(assignees, ["organization"]).select(
        col("assignee_id").alias("company_id"), col("organization").alias("name")
    )


def extract_companies(
    assignees: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Build the raw companies table, limited to those referenced by ``links`` if provided."""
    if links is not None:
        assignees = filter_linked_entities(assignees, links, "assignee_id")
    return empties_to_null(company_names(assignees))


def valid_inventor_links(inventor_links: DataFrame) -> DataFrame:
    """Return ``patent_id, inventor_id`` for inventor links that have both ids."""
    return drop_incomplete(inventor_links.select("patent_id", "inventor_id"))


def valid_assignee_links(assignee_links: DataFrame) -> DataFrame:
    """Return ``patent_id, company_id`` for assignee links that have both ids."""
    return drop_incomplete(
        assignee_links.select("patent_id", col("assignee_id").alias("company_id"))
    )


def build_relationships(
    inventor_links: DataFrame, assignee_links: DataFrame, keep_unassigned: bool = False
) -> DataFrame:
    """Build the bridge table by joining inventor links to assignee links on ``patent_id``.

    Patents without an assignee are dropped, or kept with a null company if ``keep_unassigned`` is
    set. The result is empty if either source lacks one of its two id columns.
    """
    if not (
        _has_columns(inventor_links, "patent_id", "inventor_id")
        and _has_columns(assignee_links, "patent_id", "assignee_id")
    ):
        null_id = lit(None).cast("string")
        return inventor_links.limit(0).select(
            [null_id.alias(name) for name in LINK_COLUMNS]
        )
    how = "left" if keep_unassigned else "inner"
    return skew_join(
        valid_inventor_links(inventor_links),
        valid_assignee_links(assignee_links),
        "patent_id",
        how,
    )


def _has_columns(df: DataFrame, *columns: str) -> bool:
    return set(columns) <= set(df.columns)
