"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ridelens import build_session
from ridelens.sizing import (
    MAX_BROADCAST_BYTES_CONF,
    MAX_GROUP_ROWS_CONF,
    ROWS_PER_TASK_CONF,
)
from tests.networks import Network, make_dirty_network

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with thresholds low enough to disable broadcast joins and force skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, "4")
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def small_task_spark(spark):
    """A session configured for 100 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "100")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder containing the sample data at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return make_dirty_network(tmp_path_factory.mktemp("tangled"), seed=7).save()


@pytest.fixture
def network(tmp_path) -> Network:
    return Network(tmp_path / "source")
