import pytest

from tagtide.llm import quality, rows
from tagtide.operators import components, skew


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test twice: with defaults, then forcing the code paths for large or skewed inputs."""
    if request.param == "large":
        monkeypatch.setattr(skew, "HOT_ROWS", 4)
        monkeypatch.setattr(rows, "MAX_BROADCAST_ENTRIES", -1)
        monkeypatch.setattr(quality, "MAX_BROADCAST_GROUPS", -1)
        monkeypatch.setattr(components, "MAX_REMAINING_LINKS", 10)
