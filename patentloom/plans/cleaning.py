"""Clean the four raw CSV files, writing table profiles and an audit of dropped rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from patentloom.functions import as_iso_date
from patentloom.model import LINK_COLUMNS, RAW_SCHEMAS, TABLE_NAMES, PatentTables
from patentloom.operators import clean
from patentloom.operators.filters import count_duplicates
from patentloom.operators.ordering import (
    ascending,
    materialize_top_n,
    add_position,
    union_by_name,
    union_with_label,
)
from patentloom.operators.quality import cleaning_audit
from patentloom.operators.sieve import (
    build_bloom_filter,
    count_copies_prefiltered,
    flag_bloom_matches,
)
from patentloom.plans.outputs import csv_path
from patentloom.scratch import checkpoint, materialize, working_folder
from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.delimited import scan_csv, sink_csv, estimate_uncompressed_bytes
from patentloom.sources.documents import collect_ordered_list, write_document

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3

# Up to this size, shuffling the whole file is faster than prefiltering it with a Bloom filter.
LARGE_FILE_BYTES = 32 * 2**20


def clean_files(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    keep_unassigned: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write ``clean_<table>.csv`` and ``<table>_profile.json`` per table, overwriting old output.

    Returns an audit of each table's raw, distinct and complete row counts, plus the clean row count
    read back from the output. Each raw file is parsed once, and its deduplicated rows are reused
    for all cleaning steps and the audit. Dates are written as ``yyyy-MM-dd``; input dates may also
    use any of ``date_formats``. Raw part files may be compressed.
    """
    input_paths = {
        name: files.require_exists(
            spark, csv_path(raw_dir, f"raw_{name}"), "Run the extract job first."
        )
        for name in TABLE_NAMES
    }
    large_tables = {
        name
        for name in input_paths
        if estimate_uncompressed_bytes(spark, input_paths[name]) > LARGE_FILE_BYTES
    }
    with working_folder(spark, "clean") as work_dir:

        def read_deduplicated(name: str) -> DataFrame:
            raw = scan_csv(spark, input_paths[name], RAW_SCHEMAS[name])
            if name in large_tables:
                return count_copies_prefiltered(raw, work_dir)
            return materialize(count_duplicates(raw), work_dir)

        deduped = PatentTables(
            **run_concurrently(spark, TABLE_NAMES, read_deduplicated)
        )
        iso_date = as_iso_date("filing_date", date_formats)
        deduped = deduped._replace(
            patents=deduped.patents.withColumn("filing_date", iso_date)
        )
        cleaned = _clean_tables(
            deduped, keep_unassigned, "relationships" in large_tables, work_dir
        )

        def save_and_audit(name: str) -> DataFrame:
            path = csv_path(output_dir, f"clean_{name}")
            sink_csv(getattr(cleaned, name), path)
            profile_path = files.join(output_dir, f"{name}_profile.json")
            clean_row_count = write_profile(scan_csv(spark, path), profile_path)
            log.info("%s: %d rows", path, clean_row_count)
            audit = cleaning_audit(getattr(deduped, name), name)
            return checkpoint(
                audit.withColumn("clean_rows", lit(clean_row_count).cast("bigint"))
            )

        return union_with_label(
            "table_name", run_concurrently(spark, TABLE_NAMES, save_and_audit)
        )


def _clean_tables(
    deduped: PatentTables, keep_unassigned: bool, prefilter_links: bool, work_dir: str
) -> PatentTables:
    links = deduped.relationships.drop("copies")
    valid_ids = clean.surviving_ids(
        deduped.patents, deduped.inventors, deduped.companies
    )
    referenced_ids = links
    valid_links = links.limit(0)
    unverified_links = links
    if prefilter_links:
        referenced_ids, valid_links, unverified_links = _split_links_by_validity(
            links, valid_ids, work_dir
        )
    return PatentTables(
        patents=clean.normalize_patents(deduped.patents),
        inventors=clean.normalize_inventors(
            clean.filter_valid_entities(deduped.inventors, "inventors", referenced_ids)
        ),
        companies=clean.normalize_companies(
            clean.filter_valid_entities(deduped.companies, "companies", referenced_ids)
        ),
        relationships=valid_links.unionByName(
            clean.enforce_references(unverified_links, *valid_ids, keep_unassigned)
        ),
    )


def _split_links_by_validity(
    links: DataFrame, valid_ids: Sequence[DataFrame], work_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the referenced ids, the links whose three ids are known to exist, and all other links.

    Missing ids are found by shuffling the distinct ids once, which avoids shuffling every link for
    each foreign key.
    """
    ids_by_column = {df.columns[0]: df for df in valid_ids}

    def check_foreign_key(column: str) -> tuple[DataFrame, DataFrame]:
        tagged_ids = links.select(column, lit(True).alias("on_link")).union(
            ids_by_column[column].withColumn("on_link", lit(False))
        )
        flags = bool_or("on_link").alias("named"), bool_and("on_link").alias("missing")
        referenced_ids = materialize(
            tagged_ids.dropna().groupBy(column).agg(*flags).filter("named"), work_dir
        )
        return referenced_ids.select(column), build_bloom_filter(
            referenced_ids.filter("missing"), xxhash64(column), work_dir
        )

    referenced_ids, bloom_filters = zip(
        *run_concurrently(links.sparkSession, LINK_COLUMNS, check_foreign_key).values()
    )
    flagged, needs_check = links, lit(False)
    for column, bloom_filter in zip(LINK_COLUMNS, bloom_filters):
        flagged = flag_bloom_matches(
            flagged, xxhash64(column), bloom_filter, f"caught_{column}"
        )
        needs_check |= isnull(column) | col(f"caught_{column}")
    valid_links, unverified_links = (
        flagged.filter(condition).select(links.columns)
        for condition in (~needs_check, needs_check)
    )
    return union_by_name(referenced_ids), valid_links, unverified_links


def write_profile(df: DataFrame, path: str) -> int:
    """Write row, column and per-column null counts plus a sample as JSON; return the row count.

    The counts are collected as observed metrics during the scan that selects the sample.
    """
    observation = Observation()
    sort_order = ascending(*df.columns)
    non_null_counts = [count(name).alias(name) for name in df.columns]
    observed_df = df.observe(observation, count("*").alias("*"), *non_null_counts)
    sample = add_position(
        materialize_top_n(observed_df, sort_order, SAMPLE_ROWS), sort_order
    )
    metrics = observation.get
    write_document(
        df.sparkSession,
        path,
        rows=lit(metrics["*"]),
        columns=lit(len(df.columns)),
        nulls=struct(
            [lit(metrics["*"] - metrics[name]).alias(name) for name in df.columns]
        ),
        sample=collect_ordered_list(sample, struct(*df.columns)),
    )
    return metrics["*"]
