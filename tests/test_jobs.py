"""End-to-end tests for the batch jobs. All records are synthetic."""

import json
import logging
from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import xxhash64

from patentloom import MissingInputError, open_store
from patentloom.operators import sieve
from patentloom.plans import cleaning, reports
from patentloom.plans.checking import check_inputs, require_valid_inputs
from patentloom.plans.cleaning import clean_files
from patentloom.plans.dashboard import Dashboard, take_snapshot
from patentloom.plans.exports import export_category_analysis, export_patent_details
from patentloom.plans.extraction import extract_by_class, extract_named_topic
from patentloom.plans.loading import load_tables
from patentloom.plans.query_suite import run_query_suite, run_sql
from patentloom.plans.staging import stage_archives
from patentloom.queries.inventors import INVENTOR_PRODUCTIVITY_SQL
from patentloom.queries.listings import PATENT_DETAILS_SQL
from patentloom.sources.bulk import read_source
from patentloom.sources.delimited import scan_csv, sink_csv, estimate_uncompressed_bytes
from tests.compare import assert_rows_equal, create_duckdb_connection, collect_rows
from tests.settings import using_settings
from tests.tables import (
    SMALL_SOURCES,
    generate_dirty_rows,
    read_csv_output,
    write_archives,
    write_csvs,
    write_tables,
    write_zip,
)
from tests.traffic import measure_shuffle_bytes

RAW_TABLES = {
    "raw_patents": [("1", "an acid,\nstrong", "2021-02-03", "2021.0", None)] * 2
    + [
        ("2", "a resin", "1999-05-06", "1999", " Sticky "),
        ("3", "undated", "soon", "x", None),
    ],
    "raw_inventors": [
        ("a", "ada king", "NA"),
        ("b", "BO LI", None),
        ("c", "unlinked", "US"),
    ],
    "raw_companies": [("x", "ACME llc"), ("y", None)],
    "raw_relationships": [
        ("1", "a", "x"),
        ("2", "a", "x"),
        ("2", "b", "x"),
        ("3", "b", "y"),
    ],
}


def records(path):
    return sorted(read_csv_output(path)[1:])


def test_staging_is_lossless_and_overwrites_previous_run(spark, awkward_dir, tmp_path):
    staged_dir = str(tmp_path / "staged")
    selected_columns = {"locations": ["country"]}
    metrics_df = stage_archives(
        spark,
        write_archives(tmp_path / "a", **SMALL_SOURCES),
        staged_dir,
        None,
        selected_columns,
    )
    assert_rows_equal(
        metrics_df.filter("source = 'bulk_locations'"),
        [("bulk_locations", "country", 2, 0, 2, 5)],
    )

    stage_archives(
        spark, write_archives(tmp_path / "b", **generate_dirty_rows()), staged_dir
    )
    for source in ("cpc", "patents", "locations"):
        expected_df = read_source(spark, awkward_dir, source).replace("", None)
        assert_rows_equal(read_source(spark, staged_dir, source), expected_df.collect())


@pytest.mark.parametrize("staged", [False, True])
def test_extraction_writes_all_raw_files(spark, tmp_path, staged):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    if staged:
        stage_archives(spark, source_dir, source_dir := str(tmp_path / "staged"))
    summary_df = extract_by_class(spark, source_dir, str(tmp_path))
    assert_rows_equal(
        summary_df,
        [
            ("patents", 3, 3),
            ("inventors", 2, 2),
            ("companies", 1, 1),
            ("relationships", 3, 2),
        ],
    )
    first_patent = records(tmp_path / "raw_patents.csv")[0]
    assert first_patent == ["1", "an acid", "2021-02-03", "2021", "Sour"]
    assert records(tmp_path / "raw_inventors.csv") == [
        ["a", "ada king", " us"],
        ["b", "Bo", "NA"],
    ]


def test_new_archive_alongside_staged_table_requires_explicit_source(
    spark, tmp_path, caplog
):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    stage_archives(spark, source_dir, source_dir)
    # Add a newer archive with different headers and one row that deliberately has too many fields.
    members = {
        "rows.tsv": "raw_organization\tfinal_assignee_id\nAcme Two\tx\na\tb\tc\n"
    }
    write_zip(tmp_path / "sources" / "bulk_assignees" / "later.zip", members)
    with pytest.raises(ValueError, match="say which to use"):
        extract_by_class(spark, source_dir, str(tmp_path))

    extract_by_class(spark, source_dir, str(tmp_path), use="archives")
    assert records(tmp_path / "raw_companies.csv") == [
        ["x", "ACME llc"],
        ["x", "Acme Two"],
    ]
    [log_record] = [
        record for record in caplog.records if "later.zip" in record.message
    ]
    assert (
        log_record.levelno == logging.WARNING and "'skipped': 1" in log_record.message
    )
    extract_by_class(spark, source_dir, str(tmp_path), use="staged")
    assert records(tmp_path / "raw_companies.csv") == [["x", "ACME llc"]]


def test_named_topic_keeps_all_inventors_and_companies_and_skips_non_data_files(
    spark, tmp_path
):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    members = {
        "read me.txt": "notes",
        "codes.tsv": "Patent_ID\tsymbol\n4\tF21V3/04\n1\tC07D1/00\n",
    }
    write_zip(tmp_path / "sources" / "bulk_cpc.tsv.zip", members)
    summary_df = extract_named_topic(spark, source_dir, str(tmp_path), "lighting")
    assert_rows_equal(
        summary_df,
        [
            ("patents", 1, 1),
            ("inventors", 3, 3),
            ("companies", 2, 2),
            ("relationships", 1, 1),
        ],
    )
    with pytest.raises(ValueError, match="Unknown topic"):
        extract_named_topic(spark, source_dir, str(tmp_path), "optics")


def test_extraction_falls_back_when_source_columns_are_missing(spark, tmp_path):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    for source, text in {
        "abstracts": "patent_id\tsummary\n1\tSour\n",
        "inventors": "person\tname_last\na\tKing\nc\tCole\n",
        "patent_assignees": "patent_id\towner\n1\tx\n",
    }.items():
        write_zip(tmp_path / "sources" / f"bulk_{source}.tsv.zip", {"rows.tsv": text})
    extract_by_class(spark, source_dir, str(tmp_path), cap=1)
    assert records(tmp_path / "raw_patents.csv") == [
        ["1", "an acid", "2021-02-03", "2021", ""]
    ]
    assert records(tmp_path / "raw_inventors.csv") == [["a", "a", "Unknown"]]
    assert records(tmp_path / "raw_companies.csv") == [
        ["x", "ACME llc"],
        ["y", "Lamps Ltd"],
    ]
    assert read_csv_output(tmp_path / "raw_relationships.csv") == [
        ["patent_id", "inventor_id", "company_id"]
    ]


def test_check_inputs_counts_records_and_reports_problems_without_raising(
    spark, tmp_path
):
    raw_dir = write_csvs(
        tmp_path, raw_patents=RAW_TABLES["raw_patents"], raw_inventors=[]
    )
    (tmp_path / "raw_companies.csv").touch()
    file_size = (tmp_path / "raw_patents.csv").stat().st_size
    report_df = check_inputs(spark, raw_dir)
    assert collect_rows(report_df) == [
        (
            "raw_patents",
            "good",
            4,
            "patent_id,title,filing_date,year,abstract",
            file_size,
            False,
        ),
        ("raw_inventors", "empty", 0, "inventor_id,name,country", 25, False),
        ("raw_companies", "empty", 0, "", 0, False),
        ("raw_relationships", "missing", None, None, None, False),
    ]
    with pytest.raises(MissingInputError, match="raw_relationships is missing"):
        require_valid_inputs(spark, raw_dir)


def test_uncommitted_extraction_output_is_reported_as_empty(spark, tmp_path):
    raw_dir = write_csvs(
        tmp_path,
        **{name: RAW_TABLES[name] for name in RAW_TABLES if name != "raw_patents"},
    )
    write_csvs(tmp_path / "raw_patents.csv" / "_temporary" / "0", **RAW_TABLES)
    assert collect_rows(check_inputs(spark, raw_dir))[0] == (
        "raw_patents",
        "empty",
        0,
        "",
        0,
        False,
    )
    with pytest.raises(MissingInputError, match="raw_patents is empty"):
        require_valid_inputs(spark, raw_dir)


def test_cleaning_writes_files_and_profiles_and_returns_audit(spark, tmp_path, caplog):
    audit_df = clean_files(
        spark, write_csvs(tmp_path / "raw", **RAW_TABLES), str(tmp_path)
    )
    assert collect_rows(audit_df) == [
        ("patents", 4, 3, 2, 2),
        ("inventors", 3, 3, 3, 2),
        ("companies", 2, 2, 1, 1),
        ("relationships", 4, 4, 4, 3),
    ]
    assert records(tmp_path / "clean_patents.csv") == [
        ["1", "An Acid,\nStrong", "2021-02-03", "2021", "No abstract available"],
        ["2", "A Resin", "1999-05-06", "1999", "Sticky"],
    ]
    assert json.loads((tmp_path / "companies_profile.json").read_text()) == {
        "rows": 1,
        "columns": 2,
        "nulls": {"company_id": 0, "name": 0},
        "sample": [{"company_id": "x", "name": "Acme Llc"}],
    }
    assert "is on a link" not in caplog.text


def test_cleaning_warns_when_no_inventor_matches_a_relationship(
    spark, tmp_path, caplog
):
    raw_dir = write_csvs(
        tmp_path / "raw", **RAW_TABLES | {"raw_relationships": [("1", "other", "x")]}
    )
    clean_files(spark, raw_dir, str(tmp_path))
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == ["No inventor_id is on a link, so all rows are kept."]


def run_clean_job(spark, raw_dir, output_dir, keep_unassigned=False):
    audit_rows = collect_rows(
        clean_files(spark, raw_dir, str(output_dir), keep_unassigned)
    )
    return audit_rows, [
        records(output_dir / f"clean_{name}.csv") for name, *_ in audit_rows
    ]


@pytest.mark.parametrize("slots, keep_unassigned", [(1, False), (sieve.SLOTS, True)])
def test_large_file_cleaning_matches_small_file_cleaning(
    spark, tmp_path, monkeypatch, slots, keep_unassigned
):
    raw_dir = write_csvs(tmp_path / "raw", **generate_dirty_rows())
    expected = run_clean_job(spark, raw_dir, tmp_path / "small", keep_unassigned)
    monkeypatch.setattr(cleaning, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(sieve, "SLOTS", slots)
    assert (
        run_clean_job(spark, raw_dir, tmp_path / "large", keep_unassigned) == expected
    )


def test_large_file_cleaning_shuffles_only_possible_duplicates_and_orphans(
    spark, tmp_path, monkeypatch
):
    ids = [sha256(bytes([n])).hexdigest() for n in range(25)]
    links = [
        (patent, inventor, company)
        for patent in ids
        for inventor in ids
        for company in ids
    ]
    tables = {
        name: [(key, *RAW_TABLES[name][0][1:]) for key in ids] for name in RAW_TABLES
    }
    tables["raw_relationships"] = [*links, links[0], (ids[0], "nobody", ids[0])]
    raw_dir = write_csvs(tmp_path / "raw", **tables)
    monkeypatch.setattr(cleaning, "LARGE_FILE_BYTES", 2**20, raising=False)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audit_df, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: clean_files(spark, raw_dir, str(tmp_path))
        )
    assert collect_rows(audit_df)[-1] == (
        "relationships",
        15_627,
        15_626,
        15_626,
        15_625,
    )
    assert shuffle_bytes < 20 * len(links)


def test_loaded_bloom_filter_has_low_false_positive_rate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "SLOTS", 256)
    df = spark.range(50_000)
    fingerprint = xxhash64("id")
    bloom_filter = sieve.build_bloom_filter(
        df.filter("id < 1000"), fingerprint, str(tmp_path)
    )
    matched_df = sieve.flag_bloom_matches(
        df, fingerprint, bloom_filter, "caught"
    ).filter("caught")
    assert matched_df.filter("id < 1000").count() == 1000
    assert matched_df.filter("id >= 1000").count() < 490


def test_compressed_file_cleaning_matches_uncompressed(spark, tmp_path):
    plain_dir = write_csvs(tmp_path / "raw", **generate_dirty_rows())
    gzip_dir = tmp_path / "packed"
    for name in RAW_TABLES:
        sink_csv(
            scan_csv(spark, f"{plain_dir}/{name}.csv"), f"{gzip_dir}/{name}.csv", "gzip"
        )
    compressed_bytes = sum(
        part.stat().st_size for part in gzip_dir.glob("raw_patents.csv/part-*.gz")
    )
    assert (
        estimate_uncompressed_bytes(spark, f"{gzip_dir}/raw_patents.csv")
        > compressed_bytes
        > 0
    )
    expected = run_clean_job(spark, plain_dir, tmp_path / "from plain")
    assert run_clean_job(spark, str(gzip_dir), tmp_path / "from packed") == expected


def test_loading_casts_types_keeps_all_rows_and_overwrites(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    load_tables(
        spark,
        write_csvs(tmp_path / "old", "clean_", **generate_dirty_rows()),
        store_dir,
    )
    load_tables(spark, write_csvs(tmp_path / "new", "clean_", **RAW_TABLES), store_dir)
    acid_row = ("1", "an acid,\nstrong", None, date(2021, 2, 3), 2021)
    resin_row = ("2", "a resin", " Sticky ", date(1999, 5, 6), 1999)
    assert_rows_equal(
        spark.table("patents"),
        [acid_row, acid_row, resin_row, ("3", "undated", None, None, None)],
    )
    assert_rows_equal(
        open_store(spark, store_dir).inventors, RAW_TABLES["raw_inventors"]
    )

    with pytest.raises(MissingInputError):
        load_tables(spark, str(tmp_path / "nowhere"), store_dir)
    assert open_store(spark, store_dir).patents.count() == 4


@pytest.mark.parametrize(
    "job",
    [stage_archives, extract_by_class, clean_files, run_query_suite, take_snapshot],
)
def test_jobs_fail_fast_on_missing_input(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_ad_hoc_sql_result_can_be_saved(spark, tmp_path):
    sql = "SELECT name, count(*) FROM relationships JOIN inventors USING (inventor_id) GROUP BY 1"
    run_sql(spark, write_tables(tmp_path, **RAW_TABLES), sql, str(tmp_path), "answer")
    assert records(tmp_path / "answer.csv") == [["BO LI", "2"], ["ada king", "2"]]


def query_as_csv_rows(sql, data_dir):
    with create_duckdb_connection(data_dir) as conn:
        result = conn.sql(sql)
        rows = [
            ["" if value is None else str(value) for value in row]
            for row in result.fetchall()
        ]
        return [result.columns, *rows]


def test_saved_results_preserve_order_across_part_files(spark, awkward_dir, tmp_path):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_query_suite(spark, awkward_dir, str(tmp_path))
        reports.analysis_report(spark, awkward_dir, str(tmp_path))
    productivity_path = tmp_path / "analysis" / "inventor_productivity.csv"
    assert len(list(productivity_path.glob("part-*"))) > 1
    assert read_csv_output(productivity_path) == query_as_csv_rows(
        INVENTOR_PRODUCTIVITY_SQL, awkward_dir
    )
    detail_rows = read_csv_output(tmp_path / "patents_full_join.csv")
    assert detail_rows == query_as_csv_rows(PATENT_DETAILS_SQL, awkward_dir)


def test_summary_writes_single_json_and_preserves_query_suite_output(spark, tmp_path):
    store_dir = write_tables(tmp_path, **RAW_TABLES)
    run_query_suite(spark, store_dir, str(tmp_path))
    reports.summary_report(spark, store_dir, str(tmp_path), title="Trial — 1")
    assert json.loads((tmp_path / "summary" / "patent_report.json").read_bytes()) == {
        "report_title": "Trial — 1",
        "topic": "Chemistry (CPC Section C)",
        "total_patents": 4,
        "total_inventors": 3,
        "total_companies": 2,
        "top_inventors": [
            {"rank": 1, "name": "ada king", "country": "NA", "patents": 2},
            {"rank": 2, "name": "BO LI", "country": None, "patents": 2},
        ],
        "top_companies": [
            {"rank": 1, "name": "ACME llc", "patents": 2},
            {"rank": 2, "name": None, "patents": 1},
        ],
        "top_countries": [
            {"country": "NA", "patents": 2, "inventors": 1, "share": 1.0}
        ],
        "yearly_trends": [{"year": 1999, "patents": 1}, {"year": 2021, "patents": 2}],
    }
    assert read_csv_output(tmp_path / "top_companies.csv")[0] == [
        "company_name",
        "patent_count",
    ]
    assert read_csv_output(tmp_path / "summary" / "top_companies.csv")[0] == [
        "name",
        "patents",
    ]


def test_dashboard_reads_only_from_snapshot(spark, tmp_path):
    take_snapshot(
        spark, write_tables(tmp_path, **RAW_TABLES), str(tmp_path / "snapshot")
    )
    write_tables(tmp_path)
    dashboard = Dashboard(spark, str(tmp_path / "snapshot"))
    assert collect_rows(dashboard.inventors(5)) == [
        ("ada king", "NA", 2),
        ("BO LI", None, 2),
    ]
    assert collect_rows(dashboard.companies(20)) == [
        ("ACME llc", 2, "ACME llc"),
        (None, 1, None),
    ]
    assert collect_rows(dashboard.countries()) == [("NA", 2, 1, 100.0)]
    assert collect_rows(dashboard.year_bounds()) == [(1999, 2021)]
    assert collect_rows(dashboard.trend(start=2000)) == [(2021, 2)]
    assert collect_rows(dashboard.trend_summary(1990, 2000)) == [
        ("1990-2000", 1999, 1999, 1999, 1, 1, 1)
    ]
    assert_rows_equal(dashboard.facets(), [("country", 1, "NA"), ("year", 1, "2021")])
    assert (dashboard.recent("NA", 2021).count(), dashboard.recent("US").count()) == (
        2,
        0,
    )
    for top_n in (4, 21):
        with pytest.raises(ValueError, match="between 5 and 20"):
            dashboard.inventors(top_n)


def test_export_partitions_by_year_and_removes_stale_partitions(
    spark, awkward_dir, tmp_path
):
    with using_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        export_patent_details(spark, awkward_dir, str(tmp_path))
        export_patent_details(
            spark, write_tables(tmp_path, **RAW_TABLES), str(tmp_path)
        )
    partitions = sorted(
        path.name for path in (tmp_path / "patent_details.parquet").glob("year=*")
    )
    assert partitions == ["year=1999", "year=2021", "year=__HIVE_DEFAULT_PARTITION__"]


def test_category_export_is_sorted_by_count_descending(spark, tmp_path):
    export_category_analysis(
        spark, write_tables(tmp_path, **SMALL_SOURCES), str(tmp_path)
    )
    output_rows = read_csv_output(tmp_path / "category_analysis.csv")
    assert [row[:6] for row in output_rows[1:]] == [
        ["C08F", "2", "2", "1", "1999", "2021"],
        ["C07D", "1", "1", "1", "2021", "2021"],
    ]
