"""Fault injection helper for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(owner: object, method: str, calls: int = 1) -> Iterator[None]:
    """Patch ``method`` to raise after ``calls`` completed calls, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError(_STOP_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        monkeypatch.setattr(owner, method, failing_wrapper)
        yield
