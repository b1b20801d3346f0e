"""Tests for resolving checkpoint and default output directories."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from ridelens.session import output_folder, get_checkpoint_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession. The cluster addresses in these tests are placeholders."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_output_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert output_folder(spark).startswith("hdfs:///shared/ridelens-")
    assert output_folder(spark) != output_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert get_checkpoint_dir(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))
