"""Tests for patent version history with late, duplicate and out-of-order batches."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from patentloom.plans.history import merge_into_history, patents_as_of, read_history
from tests.compare import assert_rows_equal
from tests.tables import create_df

START = datetime(1970, 1, 1, tzinfo=UTC)

# Synthetic batches of (patent ID, hours since START, title).
BATCHES = [
    [("1", 0, "A"), ("1", 5, "A"), ("1", 100, "A"), ("2", 0, None), ("2", 30, None)],
    [("1", 2, "B"), ("1", 2, "B"), ("1", 101, "C"), ("2", 60, "")],
    [("1", 2, None), ("1", 101, "D"), ("1", 200, "D"), ("2", 40, ""), ("01", 7, "A")],
]


def merge(spark, history_dir, batch):
    rows = [
        (id_, None, None, title, START + timedelta(hours=hour))
        for id_, hour, title in batch
    ]
    return merge_into_history(
        spark, create_df(spark, "bulk_patents", rows), str(history_dir)
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    for batch_index in order:
        merge(spark, tmp_path, BATCHES[batch_index])
    assert merge(spark, tmp_path, BATCHES[1]) == merge(spark, tmp_path, []) == 0

    hour_cols = [
        (unix_seconds(name) / 3600).cast("int") for name in ("valid_from", "valid_to")
    ]
    assert_rows_equal(
        read_history(spark, str(tmp_path)).select(
            "patent_id", "version", "patent_title", *hour_cols
        ),
        [
            ("1", 1, "A", 0, 2),
            ("1", 2, "B", 2, 5),
            ("1", 3, "A", 5, 101),
            ("1", 4, "D", 101, None),
        ]
        + [("2", 1, None, 0, 40), ("2", 2, "", 40, None), ("01", 1, "A", 7, None)],
    )
    for hour, expected in {-1: [], 2: [("1", "B"), ("2", None)]}.items():
        snapshot_df = patents_as_of(spark, str(tmp_path), START + timedelta(hours=hour))
        assert_rows_equal(snapshot_df.select("patent_id", "patent_title"), expected)
