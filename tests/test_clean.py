"""Tests for the cleaning rules and input data quality checks."""

from datetime import date

from patentloom.operators import clean, quality
from tests.compare import assert_rows_equal
from tests.tables import create_df, create_raw_tables

DEFAULT_DATE = "2020-02-03"


def test_deduplicates_before_normalizing(spark):
    rows = [("1", " h2O ", DEFAULT_DATE, "1999.7", None)] * 2 + [
        ("1", " h2O ", DEFAULT_DATE, "1999.7", "")
    ]
    rows += [
        ("1", "H2o", DEFAULT_DATE, "1999", None),
        ("2", "\t", DEFAULT_DATE, "2020", " "),
    ]
    normalized_row = ("1", "H2O", date(2020, 2, 3), 1999, "No abstract available")
    blank_row = ("2", "", date(2020, 2, 3), 2020, "")
    assert_rows_equal(
        clean.clean_patents(create_df(spark, "raw_patents", rows)),
        [normalized_row, normalized_row, blank_row],
    )


def test_drops_incomplete_patents(spark):
    rows = [
        (None, "T", DEFAULT_DATE, "2020"),
        ("", "T", DEFAULT_DATE, "2020"),
        ("1", "", DEFAULT_DATE, "2020"),
    ]
    rows += [
        ("2", "T", "2020-02-30", "2020"),
        ("3", "T", DEFAULT_DATE, "NaN"),
        ("4", "T", DEFAULT_DATE, None),
    ]
    assert clean.clean_patents(create_df(spark, "raw_patents", rows)).isEmpty()


def test_column_matching_ignores_case_whitespace_and_order(spark):
    raw_df = create_df(spark, "a string, b string", [("ACME llc", "c")]).toDF(
        " NAME", "Company_ID "
    )
    links_df = create_df(spark, "raw_relationships", [(None, None, "c")])
    assert_rows_equal(clean.clean_companies(raw_df, links_df), [("c", "Acme Llc")])


def test_keeps_all_valid_inventors_only_if_none_is_linked(spark):
    raw_df = create_df(
        spark,
        "raw_inventors",
        [("a", "ada", None), ("b", "BO", " na"), ("c", None, "US")],
    )

    def clean_with_link_to(inventor_id):
        return clean.clean_inventors(
            raw_df, create_df(spark, "raw_relationships", [(None, inventor_id)])
        )

    assert_rows_equal(clean_with_link_to("a"), [("a", "Ada", "UNKNOWN")])
    assert_rows_equal(
        clean_with_link_to("c"), [("a", "Ada", "UNKNOWN"), ("b", "Bo", "NA")]
    )


def create_linked_tables(spark):
    links = [("7", "a", "c")] * 2 + [
        ("007", "x", "c"),
        ("7.0", "a", "c"),
        ("8", "a", "c"),
    ]
    links += [("7", "b", "x"), ("7", "a", "x"), ("7", "a", None), ("7", "a", "")]
    return create_raw_tables(
        spark,
        patents=[
            ("7", "T", DEFAULT_DATE, "2020"),
            ("7", "U", DEFAULT_DATE, "2020"),
            ("8", None, DEFAULT_DATE, "2020"),
        ],
        inventors=[("a", "Ada"), ("a", "Ada"), ("b", ""), (None, "Nobody")],
        companies=[("c", " ")],
        relationships=links,
    )


def test_each_distinct_link_is_kept_or_rejected_with_first_failed_check(spark):
    assert_rows_equal(
        clean.clean_relationships(create_linked_tables(spark)), [("7", "a", "c")]
    )
    assert_rows_equal(
        clean.rejected_links(create_linked_tables(spark)),
        [
            ("7", "a", None, "missing_id", 2),
            ("007", "x", "c", "no_patent", 1),
            ("7.0", "a", "c", "no_patent", 1),
            ("8", "a", "c", "no_patent", 1),
            ("7", "b", "x", "no_inventor", 1),
            ("7", "a", "x", "no_company", 1),
        ],
    )


def test_keep_unassigned_still_drops_dangling_links(spark):
    links_df = clean.clean_relationships(
        create_linked_tables(spark), keep_unassigned=True
    )
    assert_rows_equal(links_df, [("7", "a", "c"), ("7", "a", None)])


def test_key_check_treats_empty_string_as_non_null(spark):
    checks_df = quality.declared_key_check(create_linked_tables(spark))
    assert checks_df.count() == 12
    assert_rows_equal(
        checks_df.filter("violations > 0"),
        [
            ("patents", "title", "not_null", 1),
            ("patents", "patent_id", "unique", 1),
            ("inventors", "inventor_id", "not_null", 1),
            ("inventors", "inventor_id", "unique", 1),
            ("relationships", "patent_id", "foreign_key", 2),
            ("relationships", "inventor_id", "foreign_key", 1),
            ("relationships", "company_id", "foreign_key", 3),
        ],
    )


def test_long_strings_with_common_prefix_count_as_distinct(spark):
    long_prefix = "𝛼" * 5000
    df = create_df(
        spark,
        "text string, n int",
        [(long_prefix + "a", 1), (long_prefix + "b", 1), (long_prefix + "b",), ()],
    )
    assert_rows_equal(
        quality.compute_column_stats(df),
        [("text", 1, "string", 4, 1, 2, 3 * 5001), ("n", 2, "int", 4, 2, 1, 2)],
    )
    assert_rows_equal(quality.profile_table(df), [("text", 4, 2, 1), ("n", 4, 2, 2)])
