"""Tests for checkpoint directories, scratch directories and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderloom.runtime import (
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)


def session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub("yarn", {})[0])


def test_scratch_scope_deletes_only_its_own_directories(spark):
    def create_dir():
        return Path(urlparse(create_scratch_dir(spark)).path)

    dir_before = create_dir()
    with scratch_scope():
        scoped_dirs = [create_dir(), *run_concurrently(spark, create_dir, create_dir)]
        assert all(path.is_dir() for path in scoped_dirs)
    dir_after = create_dir()
    assert not any(path.exists() for path in scoped_dirs)
    assert dir_before.is_dir() and dir_after.is_dir()


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "sales")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("team"), lambda: 2
    ) == ["sales", 2]
    context.setLocalProperty("team", None)
