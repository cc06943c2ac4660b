import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from segmentflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="segmentflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
