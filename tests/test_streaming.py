"""Tests for streaming jobs and merges across stops, restarts and replayed batches."""

from datetime import UTC, date, datetime
from functools import partial
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patentloom import streaming
from patentloom.model import text_schema
from patentloom.operators.extract import TOPICS
from patentloom.plans.deliveries import current_patents, merge_delivery
from patentloom.sources import keyed
from patentloom.sources.keyed import KeyedTable
from tests.compare import assert_rows_equal
from tests.settings import using_settings
from tests.tables import SCHEMAS, create_arrow_table, create_df, create_raw_tables

SUNDAY_NIGHT = datetime(2021, 3, 7, 23, 59, tzinfo=UTC)
MONDAY = datetime(2021, 3, 8, tzinfo=UTC)


class StreamingJobHarness:
    """Test harness for a streaming job with one source directory per input table."""

    def __init__(self, spark, base_dir: Path, start, tables, *static_args):
        self.spark = spark
        self.folder = base_dir
        self.tables = tables
        for table in tables:
            (base_dir / table).mkdir()
        streams = [
            streaming.read_arrivals(spark, str(base_dir / t), SCHEMAS[t])
            for t in tables
        ]
        self.start = partial(start, *streams, *static_args, str(base_dir))

    def deliver(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table):
            source_dir = self.folder / table
            path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            pq.write_table(
                create_arrow_table(SCHEMAS[table], rows), self.folder / "in transit"
            )
            (self.folder / "in transit").rename(path)

    def run(self, *rows_per_table):
        """Write one file per input table and run the job until all available data is processed."""
        self.deliver(*rows_per_table)
        self.start().awaitTermination()

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after the output was written."""
        commits_dir = self.folder / "progress" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def result(self):
        return self.spark.read.parquet(streaming.table_path(str(self.folder)))


def test_topic_extract_keeps_source_duplicates_and_is_idempotent_on_replay(
    spark, tmp_path
):
    cpc = create_df(
        spark, "bulk_cpc", [("1", 0, "C"), ("1", 1, "C"), ("2", 0, "c"), ("3", 0, "C")]
    )
    job = StreamingJobHarness(
        spark,
        tmp_path,
        streaming.start_topic_extract,
        ["bulk_patents"],
        cpc,
        TOPICS["chemistry"],
    )
    job.run(
        [("1", None, "2020-02-03", "T", MONDAY), ("2", None, "2020-02-03", "U", MONDAY)]
    )
    job.lose_last_commit()
    job.run(
        [("1", None, "2020-02-03", "T", SUNDAY_NIGHT), ("3", None, "soon", "", MONDAY)]
    )
    expected = [("1", "T", date(2020, 2, 3), 2020)] * 2 + [("3", None, None, None)]
    assert_rows_equal(job.result().drop("delivered_at"), expected)


def test_yearly_trend_is_stored_after_every_batch(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, streaming.start_yearly_trends, ["raw_patents"]
    )
    trends_table = streaming.yearly_trends_table(spark, str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        job.deliver(
            [
                ("1", "T", None, "2020.0"),
                (None, "T", None, "2020"),
                ("2", "T", None, "x"),
            ]
        )
        query.processAllAvailable()
        assert_rows_equal(trends_table.read(), [(2020, 1)])
        job.deliver([("1", "T", None, "2020")])
        query.processAllAvailable()
        assert_rows_equal(trends_table.read(), [(2020, 2)])
    finally:
        query.stop()
    # Simulate a crash partway through the next write.
    (tmp_path / "table" / "0000000009-snapshot" / "_temporary").mkdir(parents=True)
    assert_rows_equal(trends_table.read(), [(2020, 2)])
    job.lose_last_commit()
    job.run([("3", "T", None, "1976"), ("4", "T", None, "1975")])
    assert_rows_equal(trends_table.read(), [(1976, 1), (2020, 2)])


def test_weekly_delivery_check_includes_late_data(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, streaming.start_weekly_delivery_check, ["bulk_patents"]
    )
    job.run(
        [
            ("1", None, "2021-03-10", "T", MONDAY),
            ("2", None, None, "T", MONDAY.replace(year=2027)),
        ]
    )
    job.lose_last_commit()
    job.run(
        [("3", None, "2021-03-01", "", SUNDAY_NIGHT), ("4", None, "soon", "T", MONDAY)]
    )
    assert_rows_equal(
        streaming.weekly_deliveries_table(spark, str(tmp_path)).read(),
        [
            (date(2021, 3, 1), 1, 1, 6),
            (date(2021, 3, 8), 2, 1, -2),
            (date(2027, 3, 8), 1, 1, None),
        ],
    )


def test_each_valid_link_is_appended_once(spark, tmp_path):
    *entities, _ = create_raw_tables(
        spark,
        patents=[("1", "T", "2020-02-03", "2020")] * 2 + [("2", "T", "soon", "2020")],
        inventors=[("a", "Ada"), ("b", "Bo"), ("c", "")],
        companies=[("x", "Acme")],
    )
    job = StreamingJobHarness(
        spark,
        tmp_path,
        streaming.start_link_validation,
        ["raw_relationships"],
        *entities,
    )
    job.run(
        [
            ("1", "a", "x"),
            ("1", "a", "x"),
            ("2", "a", "x"),
            ("1", "c", "x"),
            ("1", "a", None),
        ]
    )
    job.lose_last_commit()
    job.run([("1", "a", "x"), ("1", "b", "x")])
    assert_rows_equal(job.result(), [("1", "a", "x", 0), ("1", "b", "x", 1)])


def test_link_validation_handles_empty_entity_tables(spark, tmp_path):
    *entities, _ = create_raw_tables(spark)
    job = StreamingJobHarness(
        spark,
        tmp_path,
        streaming.start_link_validation,
        ["raw_relationships"],
        *entities,
    )
    job.run([("1", "a", "x")])
    job.run([("2", "a", "x")])
    assert job.result().isEmpty()


def test_bridge_join_is_independent_of_arrival_order(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        streaming.start_bridge,
        ["bulk_patent_inventors", "bulk_patent_assignees"],
    )
    inventor_ids = [f"i{n}" for n in range(20)]
    job.run(
        [("1", inventor_id) for inventor_id in inventor_ids] + [("3", "c"), ("2", "")],
        [("2", "y"), ("1", None)],
    )
    job.run([("2", "b"), ("1", "i0")], [("1", "x"), ("1", "x"), ("4", "z")])
    job.lose_last_commit()
    job.run([("2", "b")], [("2", "y"), ("2", "z")])
    expected = [("1", inventor_id, "x") for inventor_id in inventor_ids] + [
        ("2", "b", "y"),
        ("2", "b", "z"),
    ]
    assert_rows_equal(job.result(), expected)


def test_bridge_salt_count_is_fixed_across_restarts(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        streaming.start_bridge,
        ["bulk_patent_inventors", "bulk_patent_assignees"],
    )
    job.deliver([("1", f"i{n}") for n in range(20)], [])
    job.start(salts=9).awaitTermination()
    with pytest.raises(ValueError, match="salts=9"):
        job.start(salts=2)
    job.run([], [("1", "x")])
    assert job.result().count() == 20


def test_inventor_tiers_count_distinct_patents_across_batches(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, streaming.start_inventor_tiers, ["raw_relationships"]
    )
    tiers_table = streaming.inventor_tiers_table(spark, str(tmp_path))
    job.run(
        [("1", "a", "x"), ("1", "a", "y"), ("1", "b", "x"), (None, "c"), ("2", None)]
    )
    assert_rows_equal(
        tiers_table.read(), [("a", 1, "Single (1)"), ("b", 1, "Single (1)")]
    )
    job.run([("1", "a", "z"), ("2", "a"), ("1", "b", "z")])
    job.lose_last_commit()
    job.run([("2", "a")])
    assert_rows_equal(
        tiers_table.read(), [("a", 2, "Active (2-4)"), ("b", 1, "Single (1)")]
    )


def test_links_are_deduplicated_before_reaching_state_store(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, streaming.start_inventor_tiers, ["raw_relationships"]
    )
    job.deliver([("1", "a", "x")] * 5000 + [("2", "a", "x")])
    query = job.start()
    query.awaitTermination()
    [dedupe] = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert (dedupe.numRowsUpdated, dedupe.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


MICRO_BATCHES = [
    [
        ("1", "utility", "2020-02-03", "Z", SUNDAY_NIGHT),
        ("2", "design", None, None, MONDAY),
    ],
    [
        ("1", None, "soon", None, MONDAY),
        ("2", "design", None, "～", MONDAY),
        ("01", None, None, "T", MONDAY),
    ],
    [("2", None, None, "𝛼", MONDAY), ("2", "plant", None, "𝛼", MONDAY)],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    deliveries = [create_df(spark, "bulk_patents", MICRO_BATCHES[i]) for i in order]
    for delivery in deliveries:
        merge_delivery(spark, delivery, str(tmp_path))
    paths_before_replay = sorted(tmp_path.rglob("*"))
    assert merge_delivery(spark, deliveries[0], str(tmp_path)) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before_replay
    assert_rows_equal(
        current_patents(spark, str(tmp_path)).read().drop("delivered_at"),
        [("1", None, "soon", None), ("01", None, None, "T"), ("2", "plant", None, "𝛼")],
    )


def test_keyed_table_compacts_changes_and_ignores_uncommitted_writes(spark, tmp_path):
    schema = text_schema("key", "value")
    table = KeyedTable(spark, str(tmp_path), schema, "key", max_changes=2)
    assert table.read().isEmpty()
    table.upsert(create_df(spark, schema, [("a", "1"), ("b", "1")]))

    uncommitted_dir = tmp_path / "0000000001-snapshot"
    uncommitted_dir.mkdir()
    pq.write_table(
        create_arrow_table(schema, [("a", "torn")]), uncommitted_dir / "part-0.parquet"
    )
    assert_rows_equal(table.read(), [("a", "1"), ("b", "1")])

    for rows in ([("a", "2")], [("a", None), ("c", "3")], [("c", "4")]):
        table.upsert(create_df(spark, schema, rows))
    assert_rows_equal(table.read(), [("a", None), ("b", "1"), ("c", "4")])
    assert len(table.superseded()) == 4


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_ROW_GROUP_BYTES", 50_000)
    schema = text_schema("key", "value")
    table = KeyedTable(spark, str(tmp_path), schema, "key", max_changes=3)
    table.upsert(
        spark.range(200_000).selectExpr("string(id) AS key", "md5(key) AS value")
    )

    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(
            create_df(spark, schema, [("10",), ("150000",), ("99",), ("new",)])
        )
        assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000

    for i in range(6):
        table.upsert(create_df(spark, schema, [("7", str(i)), (f"new{i}", None)]))
    assert table.superseded() and not any(
        "0000000000" in path for path in table.superseded()
    )
    assert table.read().count() == 200_006
    assert_rows_equal(table.lookup(create_df(spark, schema, [("7",)])), [("7", "5")])
