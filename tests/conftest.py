import os
import tempfile

import pytest

from tests.helpers import data_root, duck_for


@pytest.fixture(scope="session")
def spark():
    from transitloom.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="transitloom-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transitloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    """The small feed most tests run on."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
