"""Shared Spark session and directory fixtures."""

import os
from pathlib import Path

import pytest

from tallyloom import build_session
from tallyloom.session import BROADCAST_ROWS_CONF, GROUP_ROWS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving, to expose any time zone dependence."""
    session = build_session(
        "tallyloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark):
    """Provide a session whose low thresholds make small inputs trigger hot-key splitting and shuffle joins."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_CONF, "23")
    session.conf.set(BROADCAST_ROWS_CONF, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either_session(request):
    """Run a test once in each of the two sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path) -> str:
    """Create an empty directory for a test's input tables."""
    (tmp_path / "source").mkdir()
    return str(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a path for a job's output directory."""
    return str(tmp_path / "output")
