"""Tests for the technology, ownership and data quality analyses against hand-computed results.

The synthetic tables include ties, duplicates, nulls and dangling foreign keys.
"""

import pytest

from patentloom.queries.catalog import all_queries
from tests.compare import assert_rows_equal
from tests.tables import write_tables

TABLES = {
    "bulk_cpc": [
        *[("1", 0, "C", "C07D")] * 2,
        ("1", 1, "A", "A61K"),
        ("2", 0, "C", "C07D"),
        ("2", 1, "C", "C08F"),
        ("3", 0, "C", "C08F"),
        ("4", 0, "A", "A61K"),
        ("5", 0, "C", None),
        ("6", 0, "C", None),
        ("7", 0, "C", "C07D"),
        ("8", 0, None, None),
        (None, 0, "C", "C07D"),
    ],
    "bulk_patents": [
        *[("1", None, "2018-01-01", "T")] * 2,
        ("2", None, "2022-01-01", "T"),
        ("3", None, "2022-06-01", "T"),
        ("4", None, "2018-06-01", "T"),
        ("5", None, "soon", "T"),
        ("7", None, "2022-07-01", "T"),
        ("8", None, "2022-08-01", "T"),
    ],
    "bulk_patent_assignees": [
        *[("1", "x")] * 2,
        *[("2", "x"), ("2", "y"), ("5", "y"), ("6", "z"), ("3", "person"), ("7", None)],
    ],
    "bulk_assignees": [
        *[
            ("x", None, None, "Xylo"),
            ("x", None, None, "Acme"),
            ("y", None, None, "Yttria"),
        ],
        *[("z", None, None, "Zinc"), ("person", "Pat", "Lee", None)],
    ],
    "bulk_patent_inventors": [
        *[
            ("1", "a"),
            ("1", "a"),
            ("1", "b"),
            ("2", "a"),
            ("3", "c"),
            ("4", "c"),
            ("4", "d"),
        ],
        *[("7", "nameless"), ("7", None), ("7", "dangling")],
    ],
    "bulk_inventors": [
        *[("a", "A", None, "us"), ("b", "B", None, "us"), ("c", "C", None, "de")],
        *[("d", "D", None, None), ("nameless", " ", None, "nowhere")],
    ],
    "bulk_locations": [
        ("us", None, " us"),
        ("de", None, "DE"),
        ("nowhere", None, "Unknown"),
    ],
    "raw_patents": [
        *[
            ("1", "T", None, "2018"),
            ("1", "t", None, "2020.0"),
            ("2", "U", None, "n.d."),
        ],
        *[("2", "U", None, "n.d."), (None, "V"), (None, "W")],
    ],
    "raw_inventors": [("a", "A", "us"), ("a", "A", "DE"), ("b", "B", "Unknown")],
    "raw_companies": [("x", ""), ("x", None), ("x", None), ("y", "Yttria")],
    "raw_relationships": [
        *[
            ("1", "a", "x"),
            ("1", "a", "x"),
            ("1", "b", "x"),
            ("2", "b", "x"),
            ("2", None, "y"),
        ],
        *[("3", "a", None), (None, "a", "z")],
    ],
}

EXPECTED = {
    # Patents 1 and 4 are dated 2018; 2, 3 and 7 are dated 2022. Patent 8 has no section.
    "section_year_trends": [
        ("A", 2018, 2, 1.0),
        ("C", 2018, 1, 0.5),
        ("C", 2022, 3, 1.0),
    ],
    "top_companies_per_section": [
        ("A", "x", "Acme", 1, 1),
        ("C", "x", "Acme", 2, 1),
        ("C", "y", "Yttria", 2, 1),
        ("C", "z", "Zinc", 1, 3),
    ],
    # The assignees in section C hold 2, 2, 1 and 1 patents.
    "ownership_concentration": [("A", 1, 1, 1.0, 1.0), ("C", 4, 6, 2 / 6, 10 / 36)],
    # The counts total five; the US and section C each account for three.
    "country_specialization": [
        ("US", "A", 1, (1 / 3) / (2 / 5)),
        ("US", "C", 2, (2 / 3) / (3 / 5)),
        ("DE", "A", 1, (1 / 2) / (2 / 5)),
        ("DE", "C", 1, (1 / 2) / (3 / 5)),
    ],
    "class_co_occurrence": [("A61K", "C07D", 1, 1 / 4), ("C07D", "C08F", 1, 1 / 4)],
    # The total across all subclasses grows from 3 to 4.
    "emerging_subclasses": [
        ("A61K", 2, 0, 0.0),
        ("C07D", 1, 2, 1.5),
        ("C08F", 0, 2, None),
    ],
    # Patent 6 has no record, 5 no valid date, 7 no named inventor, and 3 an individual assignee.
    "chemistry_funnel": [
        (1, "classified", 6),
        (2, "has_record", 5),
        (3, "has_title_and_date", 4),
        (4, "has_inventor", 3),
        (5, "has_company", 2),
    ],
    "company_portfolios": [
        ("x", 2, 1, 2, 2, 2018, 2020),
        ("y", 1, 1, 0, 0, None, None),
    ],
    "conflicting_versions": [
        ("raw_patents", "1", 2, "title,year"),
        ("raw_inventors", "a", 2, "country"),
        ("raw_companies", "x", 3, "name"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows(spark, tmp_path, name):
    assert_rows_equal(
        all_queries()[name](spark, write_tables(tmp_path, **TABLES)), EXPECTED[name]
    )
