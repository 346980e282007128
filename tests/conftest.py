"""The Spark session that all tests share."""

from __future__ import annotations

import pytest

from table_checks import local_spark


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    yield session
    session.stop()
