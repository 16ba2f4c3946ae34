"""Tests that catalog queries return the same results as their reference SQL, where defined."""

import pytest

from patentloom.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

ORDERED_QUERIES = {
    "corporate_vs_independent",
    "country_distribution",
    "country_share",
    "country_year_counts",
    "decade_analysis",
    "innovation_trends",
    "inventor_productivity",
    "inventor_rankings",
    "leading_countries",
    "patent_details",
    "recent_patents",
    "tier_summary",
    "top_companies",
    "top_countries",
    "top_inventor_per_country",
    "top_inventors",
    "topic_trial_selection",
    "trend_index",
    "yearly_trends",
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir),
        get_reference_sql(query),
        data_dir,
        ordered=name in ORDERED_QUERIES,
    )


def test_all_ordered_queries_exist():
    assert ORDERED_QUERIES <= QUERIES.keys()
