import os

import pytest

from reelrank.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one data scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="reelrank-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
