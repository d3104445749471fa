from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from rillmark.session import build_session
from rillmark.sources.replay import MIN_BATCHES_SETTING
from tests import side_by_side
from tests.small_tables import write_empty_tables, write_edge_case_tables
from tests.streams import StreamHarness

# Each example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that retries failed tasks and uses an unusual time zone to expose time zone bugs."""
    session = build_session(
        "rillmark tests",
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            MIN_BATCHES_SETTING: "3",
            # The inputs are tiny, so compiling and explaining query plans costs more than executing them.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request) -> None:
    side_by_side.run_module(request)


def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a test that has already run concurrently with others."""
    if side_by_side.OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[side_by_side.OUTCOME].result()
    return True
