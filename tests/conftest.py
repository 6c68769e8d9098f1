import os
import tempfile

import pytest

from landfall.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[8]", app_name="landfall-tests", shuffle_partitions=8, extra_conf={
        "spark.driver.memory": "6g",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
