"""Queries that extract a topic from the staged sources, covering each table and each step."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import extract, filters, joins
from patentloom.operators.extract import TOPICS, TRIAL_SAMPLE_SIZE
from patentloom.operators.ordering import union_with_label
from patentloom.queries.sql_parts import CHEMISTRY_IDS, parse_date_sql, strip_sql
from patentloom.sources.bulk import read_source, read_sources


def _load_chemistry_ids(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    return extract.topic_patent_ids(
        read_source(spark, data_dir, "cpc"), TOPICS["chemistry"], limit
    )


def _load_chemistry_rows(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return extract.filter_to_topic(
        read_source(spark, data_dir, source), _load_chemistry_ids(spark, data_dir)
    )


def lighting_class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPC classification rows that match the lighting topic's prefix."""
    topic = TOPICS["lighting"]
    cpc = read_source(spark, data_dir, "cpc")
    return filters.filter_prefix(cpc, topic.code_column, topic.prefix)


LIGHTING_CLASS_CODES_SQL = "SELECT * FROM bulk_cpc WHERE starts_with(cpc_group, 'F21')"


def topic_patent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patent IDs of each predefined topic. A patent can belong to multiple topics."""
    cpc = read_source(spark, data_dir, "cpc")
    ids_by_topic = {
        name: extract.topic_patent_ids(cpc, topic) for name, topic in TOPICS.items()
    }
    return union_with_label("topic", ids_by_topic)


TOPIC_PATENT_IDS_SQL = """
SELECT 'chemistry' AS topic, patent_id FROM bulk_cpc
WHERE starts_with(cpc_section, 'C') AND patent_id IS NOT NULL
UNION
SELECT 'lighting', patent_id FROM bulk_cpc
WHERE starts_with(cpc_group, 'F21') AND patent_id IS NOT NULL
"""


def topic_trial_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 5,000 chemistry patent IDs for a trial extract."""
    return _load_chemistry_ids(spark, data_dir, TRIAL_SAMPLE_SIZE)


TOPIC_TRIAL_SELECTION_SQL = """
SELECT DISTINCT patent_id FROM bulk_cpc
WHERE starts_with(cpc_section, 'C') AND patent_id IS NOT NULL
ORDER BY patent_id LIMIT 5000
"""


def chemistry_inventor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified inventor links of chemistry patents, including unassigned patents."""
    return _load_chemistry_rows(spark, data_dir, "patent_inventors")


CHEMISTRY_INVENTOR_LINKS_SQL = f"""
SELECT * FROM bulk_patent_inventors WHERE patent_id IN {CHEMISTRY_IDS}
"""


def chemistry_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records of chemistry patent assignees, both companies and individuals."""
    links = _load_chemistry_rows(spark, data_dir, "patent_assignees")
    return joins.filter_linked_entities(
        read_source(spark, data_dir, "assignees"), links, "assignee_id"
    )


CHEMISTRY_ASSIGNEES_SQL = f"""
WITH linked AS (
    SELECT assignee_id FROM bulk_patent_assignees
    WHERE patent_id IN {CHEMISTRY_IDS} AND assignee_id <> '')
SELECT * FROM bulk_assignees WHERE assignee_id IN (FROM linked) OR NOT EXISTS (FROM linked)
"""


def patents_with_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patents, regardless of topic, with their dates, years and abstracts."""
    patents, abstracts = read_sources(spark, data_dir, "patents", "abstracts")
    return extract.attach_abstracts(extract.patent_records(patents), abstracts)


PATENTS_WITH_ABSTRACTS_SQL = f"""
SELECT p.patent_id, nullif(patent_title, '') AS title, {parse_date_sql("patent_date")} AS filing_date,
       year(filing_date)::INTEGER AS year, nullif(patent_abstract, '') AS abstract
FROM bulk_patents p LEFT JOIN bulk_abstracts a ON p.patent_id = nullif(a.patent_id, '')
"""


def inventors_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventors, regardless of topic, with their full names and location countries."""
    return extract.extract_inventors(
        *read_sources(spark, data_dir, "inventors", "locations")
    )


INVENTORS_WITH_COUNTRIES_SQL = f"""
SELECT nullif(inventor_id, '') AS inventor_id,
       nullif({strip_sql("concat(name_first, ' ', name_last)")}, '') AS name,
       nullif(country, '') AS country
FROM bulk_inventors i LEFT JOIN bulk_locations l ON i.location_id = nullif(l.location_id, '')
"""


def extract_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw patents table for the chemistry topic."""
    sources = read_sources(spark, data_dir, "patents", "abstracts")
    return extract.extract_patents(*sources, _load_chemistry_ids(spark, data_dir))


EXTRACT_PATENTS_SQL = f"""
SELECT * FROM ({PATENTS_WITH_ABSTRACTS_SQL}) WHERE patent_id IN {CHEMISTRY_IDS}
"""


def extract_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw inventors table for the chemistry topic."""
    sources = read_sources(spark, data_dir, "inventors", "locations")
    return extract.extract_inventors(
        *sources, chemistry_inventor_links(spark, data_dir)
    )


EXTRACT_INVENTORS_SQL = f"""
WITH linked AS (SELECT inventor_id FROM ({CHEMISTRY_INVENTOR_LINKS_SQL}) WHERE inventor_id <> '')
SELECT * FROM ({INVENTORS_WITH_COUNTRIES_SQL})
WHERE inventor_id IN (FROM linked) OR NOT EXISTS (FROM linked)
"""


def extract_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw companies table for the chemistry topic."""
    links = _load_chemistry_rows(spark, data_dir, "patent_assignees")
    return extract.extract_companies(read_source(spark, data_dir, "assignees"), links)


EXTRACT_COMPANIES_SQL = f"""
SELECT nullif(assignee_id, '') AS company_id, organization AS name
FROM ({CHEMISTRY_ASSIGNEES_SQL}) WHERE organization <> ''
"""


def build_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking chemistry patents to their inventors and companies."""
    return extract.build_relationships(
        _load_chemistry_rows(spark, data_dir, "patent_inventors"),
        _load_chemistry_rows(spark, data_dir, "patent_assignees"),
    )


BUILD_RELATIONSHIPS_SQL = f"""
SELECT patent_id, inventor_id, assignee_id AS company_id
FROM bulk_patent_inventors JOIN bulk_patent_assignees USING (patent_id)
WHERE patent_id IN {CHEMISTRY_IDS} AND inventor_id <> '' AND assignee_id <> ''
"""


def relationships_with_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table for all patents, keeping the inventor links of unassigned patents."""
    links = read_sources(spark, data_dir, "patent_inventors", "patent_assignees")
    return extract.build_relationships(*links, keep_unassigned=True)


RELATIONSHIPS_WITH_UNASSIGNED_SQL = """
SELECT patent_id, inventor_id, assignee_id AS company_id
FROM bulk_patent_inventors
LEFT JOIN (FROM bulk_patent_assignees WHERE assignee_id <> '') USING (patent_id)
WHERE patent_id <> '' AND inventor_id <> ''
"""
