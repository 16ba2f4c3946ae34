"""Tests for reading and writing CSV files."""

import random
from datetime import date

import pytest

from patentloom.model import STORE_SCHEMAS, text_schema
from patentloom.sources.delimited import scan_csv, sink_csv
from tests.compare import assert_rows_equal
from tests.settings import using_settings
from tests.tables import format_delimited_text, create_df, read_csv_output

ABC = text_schema("a", "b", "c")


def generate_adversarial_rows(count=4000):
    """Generate rows of random text containing quotes, delimiters and line breaks."""
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "'",
        "NA",
        "0",
        "𝛼",
        "\ufeff",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in ABC)
        for _ in range(count)
    ]
    return [*rows, (None, None, None), ("007", "null", "long\n" * 20_000)]


def replace_empty_with_null(rows):
    return [tuple(value or None for value in row) for row in rows]


def test_free_text_round_trips(spark, tmp_path):
    sink_csv(create_df(spark, ABC, generate_adversarial_rows()), str(tmp_path / "out"))
    assert_rows_equal(
        scan_csv(spark, str(tmp_path / "out"), ABC),
        replace_empty_with_null(generate_adversarial_rows()),
    )


def test_format_is_compatible_with_python_csv_module(spark, tmp_path):
    sink_csv(create_df(spark, ABC, generate_adversarial_rows()), str(tmp_path / "out"))
    assert replace_empty_with_null(
        read_csv_output(tmp_path / "out")[1:]
    ) == replace_empty_with_null(generate_adversarial_rows())

    (tmp_path / "in.csv").write_bytes(
        format_delimited_text(ABC.names, generate_adversarial_rows(), ",").encode()
    )
    assert_rows_equal(
        scan_csv(spark, str(tmp_path / "in.csv")),
        replace_empty_with_null(generate_adversarial_rows()),
    )


def test_overwrite_with_empty_table_writes_only_header(spark, tmp_path):
    sink_csv(create_df(spark, ABC, [("1", "2", "3")]), str(tmp_path / "out"))
    sink_csv(create_df(spark, ABC, []), str(tmp_path / "out"))
    assert read_csv_output(tmp_path / "out") == [["a", "b", "c"]]


def test_columns_are_matched_by_normalized_name_and_cast(spark, tmp_path):
    text = "\ufeff YEAR ,Abstract,x.y,Patent_ID,filing_date,title\r\n"
    text += "2020.0,A,-,007,2020-02-03,T\r\n"
    (tmp_path / "in.csv").write_bytes(text.encode())
    patents_df = scan_csv(spark, str(tmp_path / "in.csv"), STORE_SCHEMAS["patents"])
    assert_rows_equal(patents_df, [("007", "T", "A", date(2020, 2, 3), 2020)])
    with pytest.raises(ValueError, match="'a', 'b', 'c'"):
        scan_csv(spark, str(tmp_path / "in.csv"), ABC)


def test_null_markers_are_opt_in(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\nNA,N/A,\n")
    assert_rows_equal(scan_csv(spark, str(tmp_path / "in.csv")), [("NA", "N/A", None)])
    assert_rows_equal(
        scan_csv(spark, str(tmp_path / "in.csv"), ABC, ["N/A"]), [("NA", None, None)]
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "2.csv").write_text("c,b,a\n3,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), ABC).collect()


SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_single_line_rows():
    rows = (
        (f"id{n}", b, c) for n, (_, b, c) in enumerate(generate_adversarial_rows()[:-2])
    )
    return [row for row in rows if not set("".join(row)) & set("\r\n")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, line_end):
    rows = [*generate_single_line_rows(), ("a", "b", "c")] * 5
    text = format_delimited_text(ABC.names, rows, ",").replace("\n", line_end)
    (tmp_path / "in.csv").write_bytes(f"\ufeff{text}".encode())
    with using_settings(spark, SMALL_SPLITS_CONF):
        df = scan_csv(spark, str(tmp_path / "in.csv"), ABC)
        assert df.rdd.getNumPartitions() > 5
        assert_rows_equal(df, replace_empty_with_null(rows))


@pytest.mark.parametrize(
    "last_row", [("a\nquoted", "line", "break"), (" ",), ("\ufeff", "b", "c")]
)
def test_large_file_is_not_split_if_splitting_would_change_rows(
    spark, tmp_path, last_row
):
    rows = [*generate_single_line_rows(), *[last_row] * 2_000]
    (tmp_path / "in.csv").write_bytes(
        format_delimited_text(ABC.names, rows, ",").encode()
    )
    unsplit_rows = scan_csv(spark, str(tmp_path / "in.csv")).collect()
    with using_settings(spark, SMALL_SPLITS_CONF):
        assert_rows_equal(scan_csv(spark, str(tmp_path / "in.csv")), unsplit_rows)
