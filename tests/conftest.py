import os
import tempfile

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillroll-tests", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="tillroll-tests-"))
    session.sparkContext.setLogLevel("ERROR")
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


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
