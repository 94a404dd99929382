"""A pytest plugin that runs a module's ``side_by_side`` tests in threads sharing one Spark session.

A small Spark job spends most of its time planning and leaves the cores idle. Marked tests may use
``tmp_path`` and module- or session-scoped fixtures, and must not mutate shared state.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_TESTS = 6

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "side_by_side: run in a thread, next to similar tests"
    )


@pytest.fixture(scope="module", autouse=True)
def start_marked_tests(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    def resolve_argument(test: pytest.Function, name: str) -> object:
        if name == "tmp_path":
            return tmp_path_factory.mktemp(test.originalname)
        params = test.callspec.params if hasattr(test, "callspec") else {}
        return params[name] if name in params else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    for test in request.session.items:
        if test.module is request.module and test.get_closest_marker("side_by_side"):
            param_names = inspect.signature(test.function).parameters
            kwargs = {name: resolve_argument(test, name) for name in param_names}
            test.stash[_OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a marked test's future and report its outcome instead of running the test again."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
