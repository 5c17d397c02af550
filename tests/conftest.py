import os
import tempfile

import pytest

from stockyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="stockyard-test-ckpt-"))
    yield session
    session.stop()


def _data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stockyard-test-")
