import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ledgerline.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "ledgerline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def odd_dir():
    """The small tables with NULLs, repeated rows and repeated keys, when present."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return path if os.path.isdir(path) else None


@pytest.fixture(scope="session")
def sf_odd():
    path = odd_dir()
    if path is None:
        pytest.skip("no odd tables next to the scale folders")
    return path
