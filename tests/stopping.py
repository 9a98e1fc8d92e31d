"""Inject a failure at a chosen job step to simulate a process crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    pass


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise ``Stopped`` just before or after invocation number ``call`` (1-based)."""
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, step, inject_failure):
        yield
