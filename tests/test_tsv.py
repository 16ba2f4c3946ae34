"""Tests for plain and compressed TSV sources and header resolution."""

import gzip

import pytest
from pyspark.sql.types import IntegerType

from patentloom import MissingInputError
from patentloom.model import text_schema
from patentloom.sources.bulk import HEADER_RULES
from patentloom.sources.headers import (
    normalize_headers,
    resolve_columns,
    resolve_headers,
)
from tests.compare import assert_rows_equal
from tests.tables import create_df

# Intentionally malformed test records.
MALFORMED_TSV = (
    "a\tb\tc\n"
    "whole\t1\tx\n"
    "short\t2\n"
    "shortest\n"
    "long\t3\tx\ty\n"
    "long with gaps\t4\t\t\ty\n"
    "long by an empty field\t5\t\t\n"
    '"short\twith ""quoted""\ttabs\nand a break"\t6\n'
    'long with a stray " quote\t7\t\tand " another\n'
    "bad number\tseven\t\n"
    "\t\t\n"
    f'"{"very long " * 200_000}"\t8\t\tx\n'
    f'"{"very\tshort " * 200_000}"\t9'
)

EXPECTED_PARSED_ROWS = [
    ("whole", 1, "x"),
    ("short", 2, None),
    ("shortest", None, None),
    ('short\twith "quoted"\ttabs\nand a break', 6, None),
    ("bad number", None, None),
    (None, None, None),
    ("very\tshort " * 200_000, 9, None),
]

TYPED_ABC_SCHEMA = text_schema("a", "b", "c", b=IntegerType())


@pytest.mark.parametrize(
    "headers, id_header, name_header",
    [
        (
            ["Name_First", " X_Assignee_ID ", "RAW_ORGANIZATION"],
            " X_Assignee_ID ",
            "RAW_ORGANIZATION",
        ),
        (["assignee_id", "name_first", "name_last"], "assignee_id", "name_first"),
        (["kind", "assignee_id"], "assignee_id", "assignee_id"),
        (["key", "kind"], "key", "key"),
    ],
)
def test_assignee_columns_are_resolved_by_keyword(headers, id_header, name_header):
    resolved_headers = resolve_headers(headers, HEADER_RULES["assignees"])
    assert resolved_headers == {"assignee_id": id_header, "organization": name_header}


@pytest.mark.parametrize(
    "headers, code_header",
    [
        (["patent_id", "cpc_sequence", "cpc_section", "cpc_group"], "cpc_group"),
        (["patent_id", "kind", "Code_CPC", "cpc_group"], "Code_CPC"),
        (["patent_id", "symbol", "kind"], "symbol"),
        (["patent_id"], None),
    ],
)
def test_cpc_code_column_is_resolved_by_keyword_or_position(headers, code_header):
    assert resolve_headers(headers, HEADER_RULES["cpc"]).get("cpc_group") == code_header


def test_headers_with_special_characters_are_resolved_and_normalized(spark):
    df = create_df(spark, "a string, b string", [("1", "Acme")]).toDF(
        "v2.Assignee_ID", " `Name` "
    )
    assert_rows_equal(resolve_columns(df, HEADER_RULES["assignees"]), [("1", "Acme")])
    assert normalize_headers(df).columns == ["v2.assignee_id", "`name`"]
