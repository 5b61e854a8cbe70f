"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os

import pytest

from lodgeflow.session import local_session


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = local_session("lodgeflow-tests")
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
