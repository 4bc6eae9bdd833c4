import os
import tempfile

import pytest

from shopflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_folder(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
