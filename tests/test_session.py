"""Tests for shared scratch storage and temporary Spark config overrides."""

from types import SimpleNamespace

import pytest

from stratafit.session import (
    ScratchSpace,
    new_scratch_path,
    session_defaults,
    session_settings,
    get_shared_folder,
)

SET = "spark.sql.shuffle.partitions"
UNSET_CONFIG_KEY = "spark.sql.files.minPartitionNum"


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and second_path.startswith(shared_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyboardInterrupt), session_settings(
        spark, {SET: "3", UNSET_CONFIG_KEY: "3"}
    ):
        assert (spark.conf.get(SET), spark.conf.get(UNSET_CONFIG_KEY)) == ("3", "3")
        raise KeyboardInterrupt
    assert (spark.conf.get(SET), spark.conf.get(UNSET_CONFIG_KEY, None)) == ("8", None)


def test_session_defaults_do_not_override_explicit_settings(spark):
    with session_defaults(spark, {SET: "3", UNSET_CONFIG_KEY: "3"}):
        assert (spark.conf.get(SET), spark.conf.get(UNSET_CONFIG_KEY)) == ("8", "3")


def test_scratch_tables_are_deleted_on_discard_and_on_exit(spark):
    with pytest.raises(KeyboardInterrupt), ScratchSpace(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(first_df.union(first_df))
        scratch.discard(first_df)
        assert second_df.count() == 6 and len(scratch.folder.names()) == 1
        raise KeyboardInterrupt
    assert not scratch.folder.exists()
