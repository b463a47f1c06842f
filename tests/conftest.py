import os
import tempfile

import pytest

from tallyspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tallyspark-test-")
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
