"""Shared fixtures for the Spark session, workspaces and edge-case tables."""

from dataclasses import replace

import pytest

from rotorlake.session import CHECKPOINT_DIR, build_session, session_settings
from rotorlake.workspace import Workspace
from tests.odd_tables import odd_tables
from tests.support import write_source_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_DIR: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def large_workspace(workspace):
    """Return a workspace that partitions even small tables by day, as if they were large."""
    return replace(workspace, split_bytes=0)


@pytest.fixture(params=["workspace", "large_workspace"])
def any_workspace(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables().items():
        write_source_file(data_dir, table, rows)
    return str(data_dir)
