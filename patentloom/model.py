"""Data model and schemas for the tables that the library reads and writes.

Eight *bulk sources* cover all technologies. Extraction reduces them to four *working tables*:
patents, inventors, companies and the ``relationships`` bridge table. A patent with m inventors
and n companies has m x n bridge rows ("links"), so patent counts always use distinct ids.
Primary keys are not enforced: rows may be duplicated and an id may have conflicting values.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class PatentTables(NamedTuple):
    """The four working tables at any stage: raw, cleaned or stored."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    relationships: DataFrame


class BulkSources(NamedTuple):
    """The eight source tables read by extraction."""

    cpc: DataFrame
    patents: DataFrame
    abstracts: DataFrame
    patent_inventors: DataFrame
    patent_assignees: DataFrame
    inventors: DataFrame
    assignees: DataFrame
    locations: DataFrame


def text_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema with the columns ``names``, typed as string unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


TABLE_NAMES = PatentTables._fields
LINK_COLUMNS = ("patent_id", "inventor_id", "company_id")

# The id column of each entity table, which is also its foreign key column in the bridge table.
ID_COLUMNS = {
    "patents": "patent_id",
    "inventors": "inventor_id",
    "companies": "company_id",
}

# Columns that the data model declares NOT NULL.
NOT_NULL_COLUMNS = {
    "patents": ("patent_id", "title"),
    "inventors": ("inventor_id", "name"),
    "companies": ("company_id", "name"),
}

RAW_SCHEMAS = {
    "patents": text_schema("patent_id", "title", "filing_date", "year", "abstract"),
    "inventors": text_schema("inventor_id", "name", "country"),
    "companies": text_schema("company_id", "name"),
    "relationships": text_schema(*LINK_COLUMNS),
}

STORE_SCHEMAS = {
    **RAW_SCHEMAS,
    "patents": text_schema(
        "patent_id",
        "title",
        "abstract",
        "filing_date",
        "year",
        filing_date=DateType(),
        year=IntegerType(),
    ),
    "cpc_classifications": text_schema("patent_id", "cpc_section"),
}

SOURCE_SCHEMAS = {
    "cpc": text_schema(
        "patent_id",
        "cpc_sequence",
        "cpc_section",
        "cpc_subclass",
        "cpc_group",
        cpc_sequence=IntegerType(),
    ),
    "patents": text_schema(
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        "delivered_at",
        delivered_at=TimestampType(),
    ),
    "abstracts": text_schema("patent_id", "patent_abstract"),
    "patent_inventors": text_schema("patent_id", "inventor_id"),
    "patent_assignees": text_schema("patent_id", "assignee_id"),
    "inventors": text_schema("inventor_id", "name_first", "name_last", "location_id"),
    "assignees": text_schema("assignee_id", "name_first", "name_last", "organization"),
    "locations": text_schema("location_id", "city", "country"),
}

# Owner records before entity resolution, so one firm may have many ids. These ids are numeric.
REGISTRY_SCHEMAS = {
    "companies": text_schema("company_id", "name", company_id=LongType()),
    "patent_owners": text_schema(
        "patent_id", "company_id", patent_id=LongType(), company_id=LongType()
    ),
}
