import os
import tempfile

import pytest

from basketcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="basketcast-tests-")
    session = build_session(
        app_name="basketcast-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "6g",
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": "2",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="basketcast-case-")
