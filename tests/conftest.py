import os
import tempfile

import pytest

from roadpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadpulse-test-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": scratch,
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("spark.checkpoint.dir"))
