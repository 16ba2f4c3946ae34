"""Tests for patent trends over time, overall and per country, company and inventor."""

import numpy as np
import pytest

from patentloom.operators import companies, countries, teams, trends
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df, create_typed_tables

YEARLY_COUNTS_SCHEMA = "year int, patent_count bigint"
COUNTRY_YEAR_COUNTS_SCHEMA = "year int, country string, patents bigint"


def test_year_bounds_are_inclusive_and_duplicates_are_counted(spark):
    years = [1975, 1976, 1976, 2025, 2026, None]
    patents = create_typed_tables(
        spark, [("1", "T", year) for year in years] + [(None, "T", 2000)]
    ).patents
    yearly_counts = trends.yearly_trends(patents)
    assert collect_rows(yearly_counts) == [(1976, 2), (2025, 1)]
    assert collect_rows(trends.decade_analysis(yearly_counts)) == [
        (1970, 2, 1, 2.0),
        (2020, 1, 1, 1.0),
    ]
    assert collect_rows(trends.year_bounds(yearly_counts)) == [(1976, 2025)]


def test_summary_takes_the_earliest_peak_and_truncates_the_mean(spark):
    yearly_counts = create_df(
        spark, YEARLY_COUNTS_SCHEMA, [(2002, 5), (2001, 5), (2004, 1)]
    )
    assert collect_rows(trends.trend_summary(yearly_counts)) == [
        ("1976-2025", 2001, 2004, 2001, 5, 3, 3)
    ]
    assert collect_rows(trends.trend_summary(yearly_counts, 2005, 2010)) == []


def test_trend_index_is_truncated(spark):
    yearly_counts = create_df(
        spark, YEARLY_COUNTS_SCHEMA, [(2001, 100), (2002, 99), (2003, 3)]
    )
    assert [row.trend_index for row in trends.trend_index(yearly_counts).collect()] == [
        25,
        24,
        0,
    ]


def test_top_countries_break_ties_alphabetically_and_omit_missing_years(spark):
    rows = [
        (2000, "DE", 1),
        (2002, "DE", 1),
        (2000, "FR", 2),
        (2000, "US", 1),
        (2001, "US", 5),
    ]
    country_year_counts = create_df(spark, COUNTRY_YEAR_COUNTS_SCHEMA, rows)
    assert collect_rows(countries.leading_countries(country_year_counts, 2)) == [
        (1, "US", 6),
        (2, "DE", 2),
    ]
    expected = [(2000, "US", 1), (2000, "DE", 1), (2001, "US", 5), (2002, "DE", 1)]
    assert collect_rows(countries.innovation_trends(country_year_counts, 2)) == expected


def test_forecast_matches_linear_fit_on_zero_filled_years(spark):
    series = {
        "UP": [0, 1, 0, 3, 0, 4, 4, 0, 9, 7],
        "DOWN": [9] + [0] * 9,
        "FLAT": [2] * 10,
    }
    years = range(2016, 2026)
    rows = [
        (y, country, n)
        for country, counts in series.items()
        for y, n in zip(years, counts)
        if n
    ]
    country_year_counts = create_df(
        spark, COUNTRY_YEAR_COUNTS_SCHEMA, [*rows, (2015, "UP", 99), (2015, "GONE", 1)]
    )
    forecasts = countries.forecast_country_output(
        country_year_counts, 2016, 2025
    ).collect()
    assert sorted((row.country, row.year) for row in forecasts) == [
        (country, year) for country in sorted(series) for year in (2026, 2027, 2028)
    ]
    for row in forecasts:
        coefficients = np.polyfit(years, series[row.country], 1)
        assert row.slope == pytest.approx(coefficients[0], abs=5e-5)
        assert row.forecast == pytest.approx(
            max(np.polyval(coefficients, row.year), 0), abs=5e-5
        )


def create_career_tables(spark):
    return create_typed_tables(
        spark,
        [
            ("1", "T", 2000),
            ("2", "T", 2000),
            ("3", "T", 2003),
            ("3", "T", 2004),
            ("4", "T", 1970),
        ],
        relationships=[
            ("1", "a", "y"),
            ("2", "a", "y"),
            ("3", "a", "y"),
            ("3", "b", "y"),
        ]
        + [("1", "a", "x")] * 3
        + [("3", "a", "x"), ("4", "a", "z")],
    )


def test_growth_fills_gaps_with_zero(spark):
    tables = create_career_tables(spark)
    growth = companies.company_yearly_growth(tables.patents, tables.relationships)
    assert_rows_equal(
        growth.filter("company_id != 'x'").drop("company_id"),
        [
            (2000, 2, None, 2),
            (2001, 0, -2, 2),
            (2002, 0, 0, 2),
            (2003, 1, 1, 3),
            (2004, 1, 0, 4),
        ],
    )


def test_inventor_moves_count_distinct_patents_and_break_ties_by_lowest_company_id(
    spark,
):
    tables = create_career_tables(spark)
    moves = companies.inventor_moves(tables.patents, tables.relationships)
    assert_rows_equal(moves, [("a", 2003, 2000, "y", "x")])


def test_median_team_size_averages_the_two_middle_values(spark):
    team_sizes = {"1": 1, "2": 2, "3": 3, "4": 10, "5": 0}
    tables = create_typed_tables(
        spark,
        [(patent_id, "T", 2000) for patent_id in team_sizes] * 2,
        relationships=[
            (patent_id, f"i{n}")
            for patent_id, size in team_sizes.items()
            for n in range(size)
        ]
        * 2,
    )
    assert_rows_equal(
        teams.team_size_trends(tables.patents, tables.relationships),
        [(2000, 4, 1, 10, 4.0, 2.5)],
    )
