"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the sf0.001, sf0.01 and sf0.1 exports comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir():
    return data_root()


@pytest.fixture(scope="session")
def spark():
    from ledgerloom.session import build_session

    # The shared checkpoint folder is unset on a test machine; give it one.
    extra = {"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g",
             "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerloom-ckpt-")}
    session = build_session("local[8]", app_name="ledgerloom-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
