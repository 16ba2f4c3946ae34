"""Helpers for building small test inputs. All names, titles and ids are synthetic."""

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.model import (
    RAW_SCHEMAS,
    SOURCE_SCHEMAS,
    STORE_SCHEMAS,
    TABLE_NAMES,
    PatentTables,
)

SCHEMAS = {
    **{f"bulk_{source}": schema for source, schema in SOURCE_SCHEMAS.items()},
    **{f"raw_{name}": schema for name, schema in RAW_SCHEMAS.items()},
}

Rows = Iterable[Sequence]

# Three chemistry patents (the third has no assignee) and one lighting patent.
SMALL_SOURCES = {
    "bulk_cpc": [
        ("1", 0, "C", "C07D", "C07D1/00"),
        ("2", 0, "C", "C08F", "C08F2/00"),
        ("3", 0, "C", "C08F", "C08F2/00"),
        ("4", 0, "F", "F21V", "F21V3/04"),
    ],
    "bulk_patents": [
        ("1", "utility", "2021-02-03", "an acid"),
        ("2", "utility", "1999-05-06", "a resin"),
        ("3", "utility", "2021-07-08", "a glue"),
        ("4", "utility", "2010-01-05", "a lamp"),
    ],
    "bulk_abstracts": [("1", "Sour"), ("4", "Bright")],
    "bulk_patent_inventors": [
        ("1", "a"),
        ("2", "a"),
        ("2", "b"),
        ("3", "b"),
        ("4", "c"),
    ],
    "bulk_patent_assignees": [("1", "x"), ("2", "x"), ("4", "y")],
    "bulk_inventors": [
        ("a", "ada", "king", "l1"),
        ("b", "Bo", None, "l2"),
        ("c", "Cy", "Ng", "l1"),
    ],
    "bulk_assignees": [("x", None, None, "ACME llc"), ("y", None, None, "Lamps Ltd")],
    "bulk_locations": [("l1", "Northtown", " us"), ("l2", "Southtown", "NA")],
}


def create_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Create an Arrow table from a Spark schema, padding short rows with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str | StructType, rows: Rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is a StructType, a DDL string or a key of ``SCHEMAS``."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_raw_tables(spark: SparkSession, **rows: Rows) -> PatentTables:
    """Create the four raw tables. Omitted tables are empty."""
    return PatentTables(
        *[create_df(spark, f"raw_{name}", rows.get(name, [])) for name in TABLE_NAMES]
    )


def create_typed_tables(
    spark: SparkSession, patents: Rows = (), **rows: Rows
) -> PatentTables:
    """Create the four typed tables, with patents given as ``(patent_id, title, year)``."""
    patent_rows = [
        (patent_id, title, None, None, year) for patent_id, title, year in patents
    ]
    return create_raw_tables(spark, **rows)._replace(
        patents=create_df(spark, STORE_SCHEMAS["patents"], patent_rows)
    )


def write_tables(data_dir: Path, **rows: Rows) -> str:
    """Write all twelve tables to ``data_dir`` as Parquet. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def format_delimited_text(
    header: Sequence[str], rows: Rows, separator: str = "\t"
) -> str:
    """Format a header and rows as delimited text using Python's ``csv`` module."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(
        [header, *rows]
    )
    return buffer.getvalue()


def write_zip(path: Path, members: dict[str, str]) -> str:
    """Write a ZIP archive containing the given members in order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return str(path)


def write_archives(
    source_dir: Path, names: Mapping[str, str] | None = None, **rows: Rows
) -> str:
    """Write one zipped TSV file to ``source_dir`` for each of the eight sources."""
    for source, schema in SOURCE_SCHEMAS.items():
        text = format_delimited_text(schema.names, rows.get(f"bulk_{source}", []))
        file_name = names[source] if names else f"bulk_{source}.tsv.zip"
        write_zip(source_dir / file_name, {f"{source}.tsv": text})
    return str(source_dir)


def write_csvs(output_dir: Path, prefix: str = "raw_", **rows: Rows) -> str:
    """Write one CSV file to ``output_dir`` for each raw table provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        if f"raw_{name}" in rows:
            text = format_delimited_text(schema.names, rows[f"raw_{name}"], ",")
            (output_dir / f"{prefix}{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def read_csv_output(path: Path) -> list[list[str]]:
    """Read CSV part files with Python's ``csv`` module, returning one header and all rows."""
    rows: list[list[str]] = []
    for part_path in sorted(path.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += list(csv.reader(csv_file))[1 if rows else 0 :]
    return rows


def generate_dirty_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random rows for all twelve tables with a deliberately high rate of bad values."""
    rng = random.Random(seed)
    patent_ids = ["7", "007", "7.0", "D7", "", " 7", *map(str, range(8, 50))]
    inventor_ids = ["", "É", "é", "𝛼", "～", *[f"i{n}" for n in range(36)]]
    assignee_ids = ["", "C1", *[f"c{n}" for n in range(24)]]
    location_ids = ["", *[f"l{n}" for n in range(30)]]
    texts = [
        None,
        "",
        " ",
        "\u00a0\t",
        "NA",
        "null",
        "ACME llc",
        "acme LLC",
        " it's h2o\n",
        "#1",
    ]
    texts += [
        'say "hi", \\ then\tgo\r\nhome',
        "2,4-diOL 𝛼BC",
        "東京 école\u3000",
        "x" * 70,
        "\\",
    ]
    countries = [None, "", " ", "Unknown", "us", " US\t", "US", "US", "NA", "\u00a0de"]
    countries += [first + second for first in "ABCD" for second in "ABCDEF"]
    dates = [
        None,
        "",
        "1999-02-30",
        "2020-1-5",
        "05.01.2020",
        " 2020-01-05",
        "0000-01-01",
        "soon",
    ]
    dates += [
        f"{year}-03-09" for year in (1975, 1976, 1989, 1990, *range(2014, 2027))
    ] * 2
    years = [
        None,
        "",
        "NaN",
        "Infinity",
        "19xx",
        "2020d",
        "1e99",
        " 2021 ",
        "2019.7",
        "2.02e3",
    ]
    years += [
        f"{year}" for year in (1975, 1976, 1989, 1990, 2005, *range(2014, 2027))
    ] * 2
    sections = [None, "", "c", " C", "C ", "C", "C", "C", "C", "A", "F", "H", "Y"]
    subclasses = [None, "", "C07D", "C07K", "c07k", "C08F", "F21V", "H04L"]
    groups = [None, "", "F21V3/04", "f21v3/04", "F21K9/00", "C07K3/04", "H04L1/00"]
    week_start = datetime(2021, 3, 8, tzinfo=UTC)
    timestamps = [
        week_start + timedelta(seconds=s) for s in (-1, 0, 1, 45_000, 604_799, -(2**31))
    ]

    def sample_rows(num_rows: int, *value_pools: list) -> list[tuple]:
        rows = [
            tuple(rng.choice(pool) for pool in value_pools) for _ in range(num_rows)
        ]
        return rows + rng.sample(rows, num_rows // 8)

    def with_invalid_keys(ids: list[str]) -> list[str | None]:
        return [None, None, "dangling", *ids]

    sequences = [None, 0, 0, 0, 1, 3, 5, 7]
    return {
        "bulk_cpc": sample_rows(
            140, with_invalid_keys(patent_ids), sequences, sections, subclasses, groups
        ),
        "bulk_patents": sample_rows(
            90, patent_ids, [None, "design", "utility"], dates, texts, timestamps
        ),
        "bulk_abstracts": sample_rows(50, [*patent_ids, "dangling"], texts),
        "bulk_patent_inventors": sample_rows(
            130, patent_ids, with_invalid_keys(inventor_ids)
        ),
        "bulk_patent_assignees": sample_rows(
            70, patent_ids, with_invalid_keys(assignee_ids)
        ),
        "bulk_inventors": sample_rows(
            70, inventor_ids, texts, texts, with_invalid_keys(location_ids)
        ),
        "bulk_assignees": sample_rows(50, assignee_ids, texts, texts, texts),
        "bulk_locations": sample_rows(50, location_ids, texts, countries),
        "raw_patents": sample_rows(90, [None, *patent_ids], texts, dates, years, texts),
        "raw_inventors": sample_rows(80, [None, *inventor_ids], texts, countries),
        "raw_companies": sample_rows(50, [None, *assignee_ids], texts),
        "raw_relationships": sample_rows(
            200,
            with_invalid_keys(patent_ids),
            with_invalid_keys(inventor_ids),
            with_invalid_keys(assignee_ids),
        ),
    }
