"""Fault injection that interrupts a job just before or after one of its commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from stockval.sources.folder import Folder

STOP_MESSAGE = "stopped by the test"


@pytest.fixture(scope="session")
def stopped_at_commit():
    """Yield a context manager that injects and expects a failure at the n-th commit to ``root``.

    The commit's data is always written first. ``published`` controls whether the commit is also
    published before the failure.
    """
    original_publish = Folder.publish
    planned_failures = {}

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        commit_counter, fail_at, published = planned_failures.get(
            folder.path, (count(), None, True)
        )
        should_fail = next(commit_counter) == fail_at
        if published or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise InterruptedError(STOP_MESSAGE)

    @contextmanager
    def fail_at_commit(root: str, number: int, *, published: bool) -> Iterator[None]:
        planned_failures[f"{root}/commits"] = count(1), number, published
        with pytest.raises(Exception, match=STOP_MESSAGE):
            yield

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_or_fail)
        yield fail_at_commit
