"""The small data folder that corpus tests read."""

from __future__ import annotations

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")
