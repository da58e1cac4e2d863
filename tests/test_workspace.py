"""Tests for resolving the shared checkpoint directory, using mock Spark sessions."""

from pathlib import Path
from unittest import mock

import pytest

from tickerloom.workspace import get_shared_dir


def session(master, checkpoint_dir=None):
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn"))


def test_local_session_falls_back_to_temp_dir():
    spark = session("local[2]")
    get_shared_dir(spark)
    [checkpoint_dir] = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()
