from __future__ import annotations

import pytest

from talentloom.llm import corpus, phrase_index


@pytest.fixture
def large_plans(many_tasks, monkeypatch):
    """Force the query plans for a very large corpus: texts are shuffled, and only the hottest keys are broadcast."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(corpus, "MAX_HOT_KEYS", 4)
    monkeypatch.setattr(corpus, "LANE_ROWS", 16)
    monkeypatch.setattr(phrase_index, "_MAX_BROADCAST_TERMS", 0)


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_plans")
