"""Tests for the command-line interface."""

import json

import pytest

from patentloom.cli import main
from patentloom.sources.bulk import ARCHIVE_FILE_NAMES
from tests.tables import (
    SMALL_SOURCES,
    read_csv_output,
    write_archives,
    write_csvs,
    write_tables,
    write_zip,
)


@pytest.fixture
def run(spark, capsys, tmp_path):
    def run_command(*args, status=0):
        """Run a command with ``@name`` expanded to ``tmp_path/name`` and return its output."""
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_stage_commands_run_end_to_end(run, tmp_path):
    write_archives(tmp_path / "sources", **SMALL_SOURCES)
    assert "raw_patents is missing" in run("check", "@raw", status=1)
    run("extract-topic", "chemistry", "@sources", "@raw", "--cap", "2")
    assert "good" in run("check", "@raw")
    run("clean", "@raw", "@clean")
    run("load", "@clean", "@store")
    assert "An Acid" in run("sql", "@store", "SELECT title FROM patents")
    assert "PARSE_SYNTAX_ERROR" in run("sql", "@store", "SELEKT 1", status=1)
    assert "Acme Llc" in run("ask", "top_companies", "@store")
    run("snapshot", "@store", "@snapshot")
    assert "Ada King" in run("page", "@snapshot", "inventors", "--top", "5")
    assert "no filter year" in run(
        "page", "@snapshot", "inventors", "--year", "2020", status=1
    )
    assert "US" in run("page", "@snapshot", "facets")
    assert "1999" in run("page", "@snapshot", "year_bounds")


def test_run_topic_reads_upstream_archive_names_and_resumes(run, tmp_path):
    write_archives(tmp_path / "sources", ARCHIVE_FILE_NAMES, **SMALL_SOURCES)
    assert "Lamps Ltd" in run("run-topic", "lighting", "@sources", "@output")
    report_path = tmp_path / "output" / "summary" / "patent_report.json"
    summary = json.loads(report_path.read_text())
    original_mtime = report_path.stat().st_mtime_ns
    assert (summary["topic"], summary["total_inventors"]) == ("Lighting (CPC F21)", 1)
    assert (
        len(read_csv_output(tmp_path / "output" / "raw" / "raw_inventors.csv")[1:]) == 3
    )

    assert "Lamps Ltd" in run(
        "run-topic", "lighting", "@sources", "@output", "--resume"
    )
    assert report_path.stat().st_mtime_ns == original_mtime
    assert "Lamps Ltd" not in run(
        "run-topic", "chemistry", "@sources", "@output", "--resume"
    )
    assert "Unknown topic" in run(
        "run-topic", "optics", "@sources", "@output", status=1
    )


def test_ingest_accepts_alternate_file_names_headers_and_date_formats(run, tmp_path):
    write_archives(tmp_path / "sources", **SMALL_SOURCES)
    header = "RAW_TITLE\tRAW_DATE\tRAW_PATENT_ID\n"
    write_zip(tmp_path / "a.zip", {"a.tsv": f"{header}an acid\t02/03/2021\t1\nshort\n"})
    write_zip(
        tmp_path / "b.zip", {"b.tsv": "patent_id\tdate\ttitle\n3\t08.07.2021\ta glue\n"}
    )
    options = "--source patents=@a.zip --source patents=@b.zip"
    options += " --date-format MM/dd/yyyy --date-format dd.MM.yyyy"
    assert "2021-07-08" in run("ingest", "@sources", "@output", *options.split())
    clean_rows = read_csv_output(tmp_path / "output" / "clean" / "clean_patents.csv")[
        1:
    ]
    assert sorted(row[:3] for row in clean_rows) == [
        ["1", "An Acid", "2021-02-03"],
        ["3", "A Glue", "2021-07-08"],
    ]
    report_rows = read_csv_output(tmp_path / "output" / "staged" / "archive_report.csv")
    assert [row[1:] for row in report_rows if row[0].endswith("/a.zip")] == [
        ["2", "1", "0", "0"]
    ]
    assert "Unknown sources" in run(
        "stage", "@sources", "@x", "--source", "p=@a.zip", status=1
    )


def test_clean_parses_custom_date_formats_strictly(run, tmp_path):
    dates = ["02/03/2021", "2/3/2021", "02/30/2021", "02/03/2021 ", "02/03/0000"]
    patents = [(str(n), "t", date_str, "2021", "a") for n, date_str in enumerate(dates)]
    empty_tables = {"raw_inventors": [], "raw_companies": [], "raw_relationships": []}
    write_csvs(tmp_path / "raw", raw_patents=patents, **empty_tables)
    run("clean", "@raw", "@clean", "--date-format", "MM/dd/yyyy")
    clean_rows = read_csv_output(tmp_path / "clean" / "clean_patents.csv")[1:]
    assert clean_rows == [["0", "T", "2021-02-03", "2021", "a"]]


def test_search_history_and_firms_commands(run, tmp_path, sample_dir):
    write_tables(tmp_path, **SMALL_SOURCES)
    assert "Build it first" in run("search", "@index", "acid", status=1)
    run("index", "@", "@index")
    assert (
        run("search", "@index", "a bright lamp", "--hits", "2").count("a bright lamp")
        == 2
    )
    assert "history rows" in run(
        "history", f"{sample_dir}/bulk_patents.parquet", "@history"
    )
    assert "utility" in run("as-of", "@history", "2020-01-01")
    assert "firm_patents" in run("firms", sample_dir, "@firms")


@pytest.mark.parametrize(
    "command, shown",
    [
        ("load-classes @tables @output", "cpc_section"),
        ("categories @tables @output --prefix F21", "F21V"),
        ("themes @tables @output", "resin"),
        ("summary @tables @output --title T", "total_patents"),
        ("merge @tables/bulk_patents.parquet @output", "4 patents inserted"),
    ],
)
def test_commands_on_staged_tables(run, tmp_path, command, shown):
    (tmp_path / "tables").mkdir()
    write_tables(tmp_path / "tables", **SMALL_SOURCES)
    assert shown in run(*command.split())


@pytest.mark.parametrize(
    "command",
    [
        "stream-topic chemistry @inbox @",
        "stream-trends @inbox",
        "stream-deliveries @inbox",
        "stream-links @inbox @",
        "stream-bridge @inbox @inbox",
        "stream-tiers @inbox",
    ],
)
def test_stream_with_empty_input_starts_and_stops(run, tmp_path, command):
    write_tables(tmp_path, **SMALL_SOURCES)
    (tmp_path / "inbox").mkdir()
    run(*command.split(), "@job")
    assert (tmp_path / "job" / "progress").is_dir()


def test_user_errors_print_message_and_exit_nonzero(run):
    assert "Run the load job first" in run("query", "@store", "@queries", status=1)
    assert "Unknown topic" in run(
        "extract-topic", "optics", "@sources", "@raw", status=1
    )
    assert "no question" in run("ask", "meaning_of_life", "@store", status=1)


def test_lists_questions_and_prints_help(run, capsys):
    assert "top_inventors" in run("questions")
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "stream-bridge" in capsys.readouterr().out
