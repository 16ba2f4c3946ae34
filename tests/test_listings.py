"""Tests for listings, using the top rows of the fully materialized join as a reference."""

import random

import pytest

from patentloom.operators import listings
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_typed_tables


def build_expected_listing(
    patents, inventors, companies, relationships, company_required
):
    rows = []
    for patent_id, inventor_id, company_id in relationships:
        company_names = [name for key, name in companies if key == company_id]
        for _, title, year in (row for row in patents if row[0] == patent_id):
            for _, inventor_name, country in (
                row for row in inventors if row[0] == inventor_id
            ):
                for company_name in company_names or (
                    [] if company_required else [None]
                ):
                    year_desc = None if year is None else -year
                    keys = (
                        year_desc,
                        patent_id,
                        inventor_id,
                        company_id,
                        title,
                        inventor_name,
                        country,
                        company_name,
                    )
                    sort_key = [(key is None, key) for key in keys]
                    rows.append(
                        (
                            sort_key,
                            (
                                patent_id,
                                title,
                                year,
                                inventor_name,
                                country,
                                company_name,
                            ),
                        )
                    )
    return [row for _, row in sorted(rows, key=lambda entry: entry[0])]


@pytest.mark.parametrize("company_required", [True, False])
@pytest.mark.parametrize("limit", [1, 7, 5000])
def test_latest_listing_matches_reference_with_duplicate_keys(
    spark, limit, company_required
):
    rng = random.Random(4)
    texts = ["A", "B", "b", None]

    def generate_rows(num_rows, *column_values):
        return [tuple(map(rng.choice, column_values)) for _ in range(num_rows)]

    table_rows = {
        "patents": generate_rows(14, "1234", texts, [2020, 2021, None]),
        "inventors": generate_rows(9, "abc", texts, ["DE", "US", None]),
        "companies": generate_rows(6, "xy", texts),
        "relationships": generate_rows(40, "12345", "abcd", ["w", "x", "y", None]),
    }
    listing_df = listings.latest_listing(
        create_typed_tables(spark, **table_rows), limit, None, company_required
    )
    expected = build_expected_listing(**table_rows, company_required=company_required)[
        :limit
    ]
    assert collect_rows(listing_df) == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_recent_patents_skips_newer_patents_without_relationships(spark):
    tables = create_typed_tables(
        spark,
        [(f"new{n}", "T", 2025) for n in range(500)]
        + [("old", "T", 2020), ("older", "T", 2019)],
        inventors=[("a", "Ada", "us")],
        relationships=[("old", "a"), ("older", "a"), ("new0", "a"), ("new1", "nobody")],
    )
    expected = [
        ("new0", "T", 2025, "Ada", "US", None),
        ("old", "T", 2020, "Ada", "US", None),
    ]
    assert collect_rows(listings.recent_patents(tables, limit=3)) == expected


def test_duplicates_in_all_tables_do_not_cause_join_explosion(spark):
    num_copies = 5000
    tables = create_typed_tables(
        spark,
        [("1", "T", 2025)] * num_copies,
        inventors=[("a", "Ada", "US")] * num_copies,
        companies=[("x", "Acme")] * num_copies,
        relationships=[("1", "a", "x")] * num_copies,
    )
    assert (
        collect_rows(listings.patent_details(tables))
        == [("1", "T", 2025, "Ada", "US", "Acme")] * 100
    )


def test_filters_and_facets_apply_after_limit(spark):
    tables = create_typed_tables(
        spark,
        [("1", "T", 2022), ("2", "T", 2021), ("3", "T", 2020)],
        inventors=[("a", "A", "US"), ("b", "B", None), ("c", "C", "DE")],
        relationships=[("1", "a"), ("2", "b"), ("3", "c")],
    )
    listing_df = listings.recent_patents(tables, limit=2)
    assert listings.browse_recent(listing_df, country="DE").isEmpty()
    assert_rows_equal(
        listings.browse_recent(listing_df, year=2021),
        [("2", "T", 2021, "B", None, None)],
    )
    expected_facets = [("country", 1, "US"), ("year", 1, "2022"), ("year", 2, "2021")]
    assert_rows_equal(listings.facet_values(listing_df), expected_facets)
