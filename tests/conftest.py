"""Fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os

import pytest
from support import data_root, make_session


@pytest.fixture(scope="session")
def spark():
    yield make_session()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
