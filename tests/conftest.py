"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillflow.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tillflow-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows sample next to the scale samples")
    return path


@pytest.fixture()
def store(spark):
    from tillflow.session import shared_root
    from tillflow.sources.store import TableStore

    return TableStore(spark, shared_root(spark, "test"), new=True)


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (order ignored)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
