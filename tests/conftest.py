"""Shared fixture: one local session for the tests."""

from __future__ import annotations

import tempfile

import pytest

from tabletrek.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabletrek-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
