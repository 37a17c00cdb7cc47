"""Shared fixtures: one local Spark session, input folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from govflow.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="govflow-test-ckpt-")
    s = local_session("govflow-tests", cores="4", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s
    s.stop()


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="govflow-test-out-")
