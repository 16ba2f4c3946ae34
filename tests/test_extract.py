"""Tests for filtering patents by topic and extracting the raw tables."""

from datetime import date

import pytest

from patentloom.operators import extract
from patentloom.operators.extract import TOPICS, Topic
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df


def test_cap_selects_first_distinct_ids_in_lexicographic_order(spark):
    rows = [
        ("9", 0, "C"),
        ("10", 0, "C"),
        ("10", 1, "C"),
        ("11", 0, "C "),
        ("0", 0, "c"),
    ]
    cpc_df = create_df(
        spark, "bulk_cpc", [*rows, ("1", 0, " C"), (None, 0, "C"), ("2", 0, None)]
    )
    assert collect_rows(
        extract.topic_patent_ids(cpc_df, TOPICS["chemistry"], cap=2)
    ) == [("10",), ("11",)]


def test_resolves_topics_by_class_or_name():
    assert Topic.of_class("C07") == Topic("C07", "cpc_group")
    assert extract.get_topic("chemistry") == Topic("C", "cpc_section")
    with pytest.raises(ValueError, match="Unknown topic"):
        extract.get_topic("optics")


def test_duplicate_patents_and_abstracts_fan_out_in_join(spark):
    patent_rows = [("1", None, "2020-02-03", "T")] * 2 + [
        ("2", None, "2020-02-30", ""),
        ("3",),
    ]
    abstracts_df = create_df(
        spark, "bulk_abstracts", [("1", "A"), ("1", ""), ("3", "C")]
    )
    ids_df = create_df(spark, "patent_id string", [("1",), ("1",), ("2",)])
    expected_patent = ("1", "T", date(2020, 2, 3), 2020)
    assert_rows_equal(
        extract.extract_patents(
            create_df(spark, "bulk_patents", patent_rows), abstracts_df, ids_df
        ),
        [(*expected_patent, "A"), (*expected_patent, None)] * 2
        + [("2", None, None, None, None)],
    )


@pytest.mark.parametrize(
    "linked_ids, kept",
    [
        (["a", "a", "p"], ["a"]),
        (["unknown"], []),
        ([None, ""], ["a", "b"]),
        ([], ["a", "b"]),
    ],
)
def test_falls_back_to_all_companies_only_if_links_have_no_assignee_ids(
    spark, linked_ids, kept
):
    assignee_rows = [
        ("a", None, None, "A"),
        ("b", None, None, "B"),
        ("p", "Ada", "King", None),
    ]
    links_df = create_df(
        spark,
        "bulk_patent_assignees",
        [("1", assignee_id) for assignee_id in linked_ids],
    )
    companies_df = extract.extract_companies(
        create_df(spark, "bulk_assignees", assignee_rows), links_df
    )
    assert_rows_equal(
        companies_df, [(assignee_id, assignee_id.upper()) for assignee_id in kept]
    )


def test_location_join_keeps_all_countries_and_never_matches_null_keys(spark):
    inventor_rows = [
        ("a", "Ada", "King", "l1"),
        ("b", None, " ", None),
        ("c", None, "Cole", ""),
    ]
    location_rows = [
        ("l1", "X", "us"),
        ("l1", "X", "NA"),
        (None, "X", "DE"),
        ("", "X", "FR"),
    ]
    inventors_df = extract.extract_inventors(
        create_df(spark, "bulk_inventors", inventor_rows),
        create_df(spark, "bulk_locations", location_rows),
    )
    matched_rows = [("a", "Ada King", "us"), ("a", "Ada King", "NA")]
    assert_rows_equal(
        inventors_df, [*matched_rows, ("b", None, None), ("c", "Cole", None)]
    )


def test_bridge_table_pairs_inventors_with_assignees(spark):
    inventor_links = [("1", "a"), ("1", "b"), ("1", None), ("2", "c"), ("3", "d")]
    assignee_links = [
        ("1", "x"),
        ("1", "y"),
        ("1", "y"),
        ("1", None),
        ("2", ""),
        ("4", "z"),
    ]
    link_dfs = (
        create_df(spark, "bulk_patent_inventors", inventor_links),
        create_df(spark, "bulk_patent_assignees", assignee_links),
    )
    assigned_rows = [
        ("1", inventor_id, assignee_id) for inventor_id in "ab" for assignee_id in "xyy"
    ]
    assert_rows_equal(extract.build_relationships(*link_dfs), assigned_rows)
    assert_rows_equal(
        extract.build_relationships(*link_dfs, keep_unassigned=True),
        [*assigned_rows, ("2", "c", None), ("3", "d", None)],
    )
