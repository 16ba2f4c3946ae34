"""Tests for ties, shares and positions in inventor, company and country rankings."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, ntile, rank

from patentloom.operators import companies, countries, inventors
from patentloom.operators.ordering import ntile_from_position
from tests.compare import assert_rows_equal, collect_rows
from tests.settings import using_settings
from tests.tables import create_df, create_typed_tables

INVENTOR_COUNTS_SCHEMA = (
    "inventor_id string, name string, country string, patent_count bigint"
)
COUNTRY_TOTALS_SCHEMA = "country string, patent_count bigint, inventor_count bigint"


def test_counts_distinct_patents_per_inventor_and_country(spark):
    tables = create_typed_tables(
        spark,
        inventors=[
            ("a", "Kim", "us"),
            ("a", "Kim", " US"),
            ("a", "Kim", None),
            ("b", "Kim", "US"),
        ],
        relationships=[
            ("1", "a", "x"),
            ("1", "a", "y"),
            ("2", "a"),
            ("1", "b"),
            (None, "b"),
        ],
    )
    counts_df = inventors.inventor_patent_counts(tables.inventors, tables.relationships)
    expected = [("Kim", "US", 2), ("Kim", None, 2), ("Kim", "US", 1)]
    assert collect_rows(inventors.top_inventors(counts_df)) == expected


def test_ties_share_rank_and_are_ordered_by_id(spark):
    counts_df = create_df(
        spark,
        INVENTOR_COUNTS_SCHEMA,
        [("b", "B", "US", 3), ("a", "A", "US", 3), ("c", "C", "DE", 2)],
    )
    expected_rankings = [("A", "US", 3, 1, 1, 1, 37.5), ("B", "US", 3, 1, 1, 2, 37.5)]
    expected_rankings.append(("C", "DE", 2, 3, 2, 3, 25.0))
    assert collect_rows(inventors.inventor_rankings(counts_df)) == expected_rankings
    assert (
        collect_rows(inventors.inventor_rankings(counts_df, limit=1))
        == expected_rankings[:1]
    )
    expected_top_inventors = [("US", "A", 3, 1), ("US", "B", 3, 1), ("DE", "C", 2, 1)]
    assert (
        collect_rows(inventors.top_inventor_per_country(counts_df))
        == expected_top_inventors
    )


def test_percentages_round_half_up(spark):
    counts_df = create_df(
        spark, INVENTOR_COUNTS_SCHEMA, [("a", "A", "US", 19_799), ("b", "B", "US", 201)]
    )
    rankings = inventors.inventor_rankings(counts_df).collect()
    assert [row.pct_of_total for row in rankings] == [99.0, 1.01]


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_position_matches_spark_ntile(spark, tiles):
    positions = [
        (num_rows, position)
        for num_rows in range(1, 41)
        for position in range(1, num_rows + 1)
    ]
    comparison_df = create_df(spark, "rows bigint, position bigint", positions).select(
        ntile_from_position(col("position"), col("rows"), tiles),
        ntile(tiles).over(Window.partitionBy("rows").orderBy("position")),
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_full_ranking_across_range_partitions_matches_global_window(spark):
    rng = random.Random(3)
    rows = [
        (f"i{n}", None, None, rng.choice([1, 1, 1, 1, 1, 2, 3, 50]))
        for n in range(1001)
    ]
    counts_df = create_df(spark, INVENTOR_COUNTS_SCHEMA, rows)
    rank_window = Window.orderBy(desc("patent_count"))
    expected_df = counts_df.select(
        "*",
        rank().over(rank_window),
        dense_rank().over(rank_window),
        ntile(4).over(Window.orderBy(*inventors.inventor_order())),
        100 * col("patent_count") / F.sum("patent_count").over(Window.partitionBy()),
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            inventors.inventor_rankings_full(counts_df), expected_df.collect()
        )


def create_country_totals_df(spark, count):
    return create_df(
        spark, COUNTRY_TOTALS_SCHEMA, [(f"C{n:02}", 10, 1) for n in range(count)]
    )


def test_country_share_is_relative_to_listed_countries(spark):
    shares = collect_rows(countries.country_share(create_country_totals_df(spark, 21)))
    assert shares == [(f"C{n:02}", 10, 1, 0.05, 5.0) for n in range(20, 0, -1)]


@pytest.mark.parametrize(
    "count, limit, other",
    [(8, 10, []), (9, 10, [10]), (12, 10, [20]), (12, None, [40])],
)
def test_country_distribution_groups_remainder_as_other(spark, count, limit, other):
    rows = countries.country_distribution(
        create_country_totals_df(spark, count), limit=limit
    ).collect()
    assert [(row.country, row.patent_count) for row in rows[8:]] == [
        ("Other", n) for n in other
    ]


def test_multi_country_inventor_splits_credit_without_counting_as_collaboration(spark):
    tables = create_typed_tables(
        spark,
        inventors=[
            ("a", "A", "DE"),
            ("a", "A", "US"),
            ("b", "B", "US"),
            ("c", "C", "Unknown"),
        ],
        relationships=[
            ("1", "a"),
            ("2", "a", "x"),
            ("2", "a", "y"),
            ("2", "b"),
            ("2", "c"),
        ],
    )
    inputs = tables.inventors, tables.relationships
    assert_rows_equal(countries.country_collaboration(*inputs), [("DE", "US", 1)])
    assert_rows_equal(
        countries.fractional_country_credit(*inputs), [("DE", 2, 0.75), ("US", 2, 1.25)]
    )


def test_patent_can_be_both_corporate_and_independent(spark):
    links_df = create_df(
        spark, "raw_relationships", [("1", "a", "x"), ("1", "b"), ("2", "a", "")]
    )
    ownership_df = companies.corporate_vs_independent(links_df)
    assert collect_rows(ownership_df) == [("Corporate", 2), ("Independent", 1)]
