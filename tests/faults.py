"""Fault injection for simulating a crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before(
    owner: type, method: str, when: Callable[[str], bool]
) -> Iterator[None]:
    """Inject a failure before `owner.method` runs if its first argument satisfies `when`; expect the block to raise."""
    original_method = getattr(owner, method)

    def fail_on_match(self, first_arg, *args, **kwargs):
        if when(first_arg):
            raise InjectedFailure("stopped on purpose")
        return original_method(self, first_arg, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, fail_on_match)
        yield
