"""Tests for scratch storage of intermediate results and concurrent job execution."""

import os
import time
from unittest.mock import Mock

import pytest

from patentloom import scratch
from patentloom.session import run_concurrently
from patentloom.streaming.arrivals import use_rocksdb_state_store


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint_with_count(spark.range(3))[1] == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_working_folder_deletes_only_its_own_data_on_exit(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.working_folder(spark, "trial") as working_dir:
        assert scratch.materialize(spark.range(2), working_dir).count() == 2
    assert not os.path.exists(working_dir)
    assert retained_df.count() == 3


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    completed_jobs = []

    def run_job(job_name):
        if job_name == "failing":
            raise OSError
        time.sleep(0.2)
        completed_jobs.append(job_name)

    with pytest.raises(OSError):
        run_concurrently(spark, ["failing", "slow"], run_job)
    assert completed_jobs == ["slow"]


def test_use_rocksdb_state_store_restores_session_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with use_rocksdb_state_store(spark):
        assert "RocksDB" in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    assert spark.conf.getAll == original_conf
