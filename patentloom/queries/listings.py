"""Listing queries that join relationships to their patent, inventor and company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators import listings
from patentloom.operators.ordering import union_with_label
from patentloom.plans.exports import export_patent_details
from patentloom.queries.sql_parts import INVENTORS, PATENTS
from patentloom.scratch import create_scratch_dir
from patentloom.sources.store import open_store

_LISTING_ORDER = """year DESC NULLS LAST, patent_id, inventor_id, r.company_id NULLS LAST,
    title NULLS LAST, i.name NULLS LAST, i.country NULLS LAST, c.name NULLS LAST"""


def _recent_sql(since: int, limit: int) -> str:
    return f"""
    SELECT patent_id, title, year, i.name AS inventor, country, c.name AS company
    FROM raw_relationships r JOIN {PATENTS} USING (patent_id) JOIN {INVENTORS} i USING (inventor_id)
    LEFT JOIN raw_companies c USING (company_id)
    WHERE year >= {since} ORDER BY {_LISTING_ORDER} LIMIT {limit}
    """


def _load_browsable_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.browsable_listing(open_store(spark, data_dir))


def patent_details_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full listing as a table partitioned by year and read it back."""
    return export_patent_details(
        spark, data_dir, create_scratch_dir(spark, "patent_details")
    )


PATENT_DETAILS_EXPORT_SQL = f"""
SELECT patent_id, title, year, i.name AS inventor_name, i.country AS inventor_country,
       c.name AS company_name
FROM raw_relationships r JOIN {PATENTS} USING (patent_id) JOIN {INVENTORS} i USING (inventor_id)
JOIN raw_companies c USING (company_id)
"""


def patent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent relationships with patent title, inventor and company."""
    return listings.patent_details(open_store(spark, data_dir))


PATENT_DETAILS_SQL = f"{PATENT_DETAILS_EXPORT_SQL} ORDER BY {_LISTING_ORDER} LIMIT 100"


def recent_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent relationships since 2020, including those with no company."""
    return listings.recent_patents(open_store(spark, data_dir))


RECENT_PATENTS_SQL = _recent_sql(since=2020, limit=20)


def browse_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard listing unfiltered and filtered by US, by latest year, and by both."""
    listing_df = _load_browsable_listing(spark, data_dir).drop("position")
    latest_year = listing_df.agg(F.max("year")).scalar()
    selections = {
        "all": listings.browse_recent(listing_df),
        "country": listings.browse_recent(listing_df, country="US"),
        "year": listings.browse_recent(listing_df, year=latest_year),
        "both": listings.browse_recent(listing_df, "US", latest_year),
    }
    return union_with_label("selection", selections)


BROWSE_RECENT_SQL = f"""
WITH listing AS ({_recent_sql(since=2015, limit=100)}), latest AS (SELECT max(year) FROM listing)
SELECT 'all' AS selection, * FROM listing
UNION ALL SELECT 'country', * FROM listing WHERE country = 'US'
UNION ALL SELECT 'year', * FROM listing WHERE year = (FROM latest)
UNION ALL SELECT 'both', * FROM listing WHERE country = 'US' AND year = (FROM latest)
"""


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country and year filter options for the dashboard listing."""
    return listings.facet_values(_load_browsable_listing(spark, data_dir))


FACET_VALUES_SQL = f"""
WITH listing AS ({_recent_sql(since=2015, limit=100)})
SELECT 'country' AS facet, (row_number() OVER (ORDER BY country))::INTEGER AS position,
       country AS value
FROM listing WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'year', (row_number() OVER (ORDER BY year DESC))::INTEGER, year::VARCHAR
FROM listing GROUP BY year
"""
