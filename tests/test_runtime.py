"""Tests for shared scratch space and concurrent jobs."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from fieldhouse import runtime


def session(master, conf):
    """Return a mock of a new SparkSession, since the real session's config is fixed at startup."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    first_dir, second_dir = (runtime.new_work_dir(spark, "scratch") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs://cluster/shared/fieldhouse/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session(master, {}))


def test_local_session_gets_default_checkpoint_dir():
    spark = session("local[4]", {})
    shared_dir = runtime.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_concurrently_waits_for_running_jobs_on_failure(spark):
    finished = []

    def run_slow_job():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert finished


def test_scratch_space_deletes_tables_on_exit_and_preserves_checkpoints(spark):
    unrelated_df = runtime.checkpoint_to_parquet(spark.range(2))
    with runtime.scratch_space(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        checkpointed_df = runtime.checkpoint(scratch_df)
    assert not any(file.exists() for file in files)
    assert (checkpointed_df.count(), unrelated_df.count()) == (3, 2)
