import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr("roadtally.operators.joins.BROADCAST_LIMIT_BYTES", 0)
