"""Fixtures for the corpus operators."""

import pytest

from linkrank.llm.common import frames
from linkrank.llm.text import mixing


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Force the large-data code paths: every join shuffles, and hot keys are split."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", -1)
