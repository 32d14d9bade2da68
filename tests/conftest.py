"""Shared fixtures: one local Spark session and the test table folders.

Tests that read the generated tables take their parent folder (the one
holding sf0.001, sf0.01 and sf0.1) from TEST_DATA_DIR and are skipped when
it is not set."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tallyframe-tests", shuffle_partitions=4)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def out_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tallyframe-test-out-")
