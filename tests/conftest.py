import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from spokeline.session import build_session
    session = build_session("local[*]", "spokeline-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
