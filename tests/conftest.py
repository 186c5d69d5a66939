"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from staymetrics.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = local_session("staymetrics-tests", cores=4, checkpoint_dir=tempfile.mkdtemp(prefix="staymetrics-ckpt-"))
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.staymetrics.publish.root", tempfile.mkdtemp(prefix="staymetrics-publish-"))
    yield session
    session.stop()
