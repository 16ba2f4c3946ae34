"""Test that the two-pass shuffle is lossless, balanced, deterministic and uniform."""

import glob
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, lit

from patentloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, with_conflicting_columns


def collect_ordered_doc_ids(sharded_df):
    return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = [(row.shard, row.slot) for row in sharded_df.collect()]
    shard_sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(shard_sizes) for slot in range(n)
    ]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(9)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 6 and all(
        1_850 < count < 2_150 for count in permutation_counts.values()
    )


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, [(n, "x" * (n // 10)) for n in range(2_000)])
    order = collect_ordered_doc_ids(shuffle_into_shards(docs_df, 7, bucket_bytes=5_000))
    assert sorted(order) == list(range(2_000))
    assert abs(np.corrcoef(order, range(2_000))[0, 1]) < 0.07
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.07
    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(docs_df.repartition(5), 7, bucket_bytes=5_000)
        )
        == order
    )
    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(docs_df, 7, seed=1, bucket_bytes=5_000)
        )
        != order
    )


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [(1, None), (None, "no id"), (2, ""), (3, "é" * 10**6), *[(4, "twice")] * 2]
    docs_df = with_conflicting_columns(
        documents(spark, rows + [(n, "tie") for n in range(5, 50)])
    )
    docs_df = docs_df.withColumn("tags", create_map(lit("k"), "text"))
    written_df = write_shards(
        docs_df.withColumn("shard", lit("old")), str(tmp_path / "shards"), 4
    )
    assert_rows_equal(written_df.drop("shard", "slot"), docs_df.collect())
    assert_balanced_and_contiguous(written_df, 4)
    for path in glob.glob(f"{tmp_path}/shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs_df, str(tmp_path / "shards"), 4)


def test_duplicate_rows_are_distributed_across_shards(spark):
    docs_df = documents(
        spark, [(n, "text") for n in range(5_000)] + [(-1, "copy")] * 2_500
    )
    sharded_df = shuffle_into_shards(docs_df, 10, bucket_bytes=10_000)
    assert_balanced_and_contiguous(sharded_df, 10)
    duplicates_per_shard = Counter(
        row.shard for row in sharded_df.filter("doc_id = -1").collect()
    )
    assert (
        duplicates_per_shard.total() == 2_500
        and max(duplicates_per_shard.values()) < 320
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    docs_df = documents(spark, [(n, "text") for n in range(count)])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 24)
    assert written_df.count() == count
    assert_balanced_and_contiguous(written_df, 24)
