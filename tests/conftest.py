import os

import pytest

from careworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 feed folders."""
    return os.environ["TEST_DATA_DIR"]
