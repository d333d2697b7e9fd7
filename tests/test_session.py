from unittest.mock import Mock

import pytest

from tallyfold.session import (
    CHECKPOINT_SETTING,
    get_checkpoint_root,
    run_concurrently,
    new_scratch_path,
)


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "job")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(cluster_session({}))


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "reporting")
    assert run_concurrently(spark, sc.getLocalProperty, ["team"]) == {
        "team": "reporting"
    }
