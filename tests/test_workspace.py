"""Test scratch storage in the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tillhouse.sources import files
from tillhouse.sources.workspace import materialize, scratch_scope, get_checkpoint_dir


def session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn", {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert df.inputFiles() and all(checkpoint_dir in path for path in df.inputFiles())


def test_existing_dir_is_not_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        scoped_files = materialize(spark.range(5)).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == materialize(spark.range(5)).count() == 5
