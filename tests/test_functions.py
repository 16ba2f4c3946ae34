"""Tests for column expressions, using Python and NumPy as references where possible."""

import random
import sys
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql.functions import lit

from patentloom import functions as fn
from tests.tables import create_df


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_title_case_capitalizes_after_uncased_characters(spark):
    texts = ["o'neil-SMITH", "3m co.", "it's h2o", "IBM", "a\tb\nc", "", None]
    expected = ["O'Neil-Smith", "3M Co.", "It'S H2O", "Ibm", "A\tB\nC", "", None]
    assert apply(spark, fn.title_case, texts) == expected


def test_title_case_matches_python(spark):
    texts = generate_random_texts("aB z'-2\t\xa0éÉßǆŉİıªⓐαΒ𝛼東")
    assert apply(spark, fn.title_case, texts) == [text.title() for text in texts]


def test_strip_whitespace_matches_python(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    texts = generate_random_texts(whitespace + "a𝛼東\u200b\ufeff")
    assert apply(spark, fn.strip_whitespace, texts) == [text.strip() for text in texts]


def test_country_normalization(spark):
    raw_countries = [" us\t", "NA", None, "\xa0", "Unknown"]
    assert apply(spark, fn.normalize_country, raw_countries) == [
        "US",
        "NA",
        "UNKNOWN",
        "",
        "UNKNOWN",
    ]
    assert apply(spark, fn.tidy_country, raw_countries) == [
        "US",
        "NA",
        None,
        "",
        "UNKNOWN",
    ]


def test_full_name_preserves_case_and_inner_whitespace(spark):
    name_parts = [
        (" ada ", "KING\n"),
        (None, "King"),
        ("Ada", ""),
        (None, None),
        (" ", "\t"),
    ]
    names_df = create_df(spark, "first string, last string", name_parts).select(
        fn.full_name("first", "last")
    )
    assert [row[0] for row in names_df.collect()] == [
        "ada  KING",
        "King",
        "Ada",
        None,
        None,
    ]


def test_short_label_truncates_by_code_point(spark):
    labels = apply(spark, lambda name: fn.short_label(name, 2), ["𝛼𝛼𝛼", "a", None])
    assert labels == ["𝛼𝛼", "a", None]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "1975-00-00",
        "0000-01-01",
        "2020-1-5",
        "2020",
        "20200105",
        "05.01.2020",
    ]
    invalid += [
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T00:00",
        "２０２０-01-05",
        "soon",
        "",
        None,
    ]
    assert apply(spark, fn.parse_date, invalid) == [None] * len(invalid)
    assert apply(spark, fn.parse_date, ["2020-02-29"]) == [date(2020, 2, 29)]


def test_parse_date_accepts_additional_formats(spark):
    raw_dates = ["05.01.2020", "2020-01-06", "31.02.2020"]
    dates = apply(spark, lambda text: fn.parse_date(text, ["dd.MM.yyyy"]), raw_dates)
    assert dates == [date(2020, 1, 5), date(2020, 1, 6), None]


def test_coerce_year_accepts_only_finite_decimal_numbers(spark):
    valid = ["2020", "2020.0", " 2020.9 ", "+2020.", "02020", "2.02e3"]
    invalid = [
        "x",
        "19xx",
        "NaN",
        "Infinity",
        "2020d",
        "0x1p3",
        "2011/12",
        "1e99",
        ".",
        "",
        None,
    ]
    assert apply(spark, fn.coerce_year, valid + invalid) == [2020] * len(valid) + [
        None
    ] * len(invalid)


def test_week_starts_on_monday_in_utc(spark):
    timestamps = [
        datetime(2021, 3, 7, 23, 59, 59, 999_999, UTC),
        datetime(2021, 3, 8, tzinfo=UTC),
    ]
    timestamps.append(datetime(1969, 12, 28, 23, 59, 59, 500_000, UTC))
    weeks = apply(
        spark, lambda ts: fn.week_start(fn.utc_date(ts)), timestamps, "timestamp"
    )
    assert weeks == [date(2021, 3, 1), date(2021, 3, 8), date(1969, 12, 22)]


def test_rounded_ratio_matches_numpy(spark):
    numerators = list(range(1000))
    ratios = apply(
        spark, lambda col: fn.rounded_ratio(col, lit(200), 2), numerators, "bigint"
    )
    assert ratios == list(np.round(np.array(numerators) / 200, 2))
    assert [ratios[numerator] for numerator in (25, 203, 109)] == [0.12, 1.01, 0.55]
    assert apply(
        spark, lambda col: fn.rounded_ratio(col, lit(0), 2), [1], "bigint"
    ) == [None]


def test_productivity_tier_boundaries(spark):
    tiers = apply(spark, fn.productivity_tier, [1, 2, 4, 5, 9, 10], "bigint")
    assert tiers == ["Single (1)"] + ["Active (2-4)"] * 2 + ["Prolific (5-9)"] * 2 + [
        "Elite (10+)"
    ]


def test_decade_of_rounds_year_down(spark):
    assert apply(spark, fn.decade_of, [1976, 1980, 2029, None], "int") == [
        1970,
        1980,
        2020,
        None,
    ]


def test_words_returns_lowercase_tokens(spark):
    texts = ["2,4-Diol: École", " ", None]
    assert apply(spark, fn.words, texts) == [["2", "4", "diol", "école"], [], []]
