"""Run a module's tests concurrently, since a single small Spark job leaves most cores idle.

This applies to tests marked ``side_by_side`` that use only parametrized arguments and the fixtures listed
below. Each test gets its own Spark session and temporary directory, and is reported by pytest as usual.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.streams import StreamHarness

SHARED_FIXTURES = {"sample_tables", "odd_tables", "empty_tables", "crashing"}
PER_TEST_FIXTURES = {"spark", "rig", "tmp_path"}
OUTCOME = pytest.StashKey[Future]()


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def is_eligible(test: pytest.Function) -> bool:
    fixtures = (
        inspect.signature(test.function).parameters.keys()
        - _get_parameters(test).keys()
    )
    return (
        test.get_closest_marker("side_by_side") is not None
        and fixtures <= SHARED_FIXTURES | PER_TEST_FIXTURES
    )


def _resolve_arguments(test: pytest.Function, request: pytest.FixtureRequest) -> dict:
    spark = request.getfixturevalue("spark").newSession()
    tmp_path = request.getfixturevalue("tmp_path_factory").mktemp("test")
    overrides = {
        "spark": spark,
        "rig": StreamHarness(spark, tmp_path),
        "tmp_path": tmp_path,
        **_get_parameters(test),
    }
    if "tables" in overrides:
        overrides["tables"] = request.getfixturevalue(overrides["tables"])
    parameters = inspect.signature(test.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in parameters
    }


def run_module(request: pytest.FixtureRequest) -> None:
    """Run the module's selected, eligible tests to completion, storing each test's future in its stash."""
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.module is request.module and is_eligible(test):
                test.stash[OUTCOME] = pool.submit(
                    test.function, **_resolve_arguments(test, request)
                )
