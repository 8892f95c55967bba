import os
import shutil
import tempfile

import pytest

from docfold.session import local_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="docfold-tests")


@pytest.fixture()
def tmp_dir():
    d = tempfile.mkdtemp(prefix="docfold-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
