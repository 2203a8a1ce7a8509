"""Fixtures: one local Spark session for the whole run and a fresh scratch folder per test."""

from __future__ import annotations

import tempfile

import pytest
from support import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
