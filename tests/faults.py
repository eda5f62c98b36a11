"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_after(
    target_class: type, method_name: str, num_calls: int = 1
) -> Iterator[None]:
    """Inject an error after a method completes `num_calls` times and assert the block raises it."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def call_with_fault(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) == num_calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_class, method_name, call_with_fault)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
