from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starcensus.session import build_session
from starcensus.sources import partitions
from tests.odd_data import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session in a daylight saving time zone, to check that results are zone-independent."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """A session that plans small tables like large ones: no partition coalescing or auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def small_partitions():
    """Lower the partition size so that even small stored tables span several partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(partitions, "UNIT_BYTES", 512)
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data sets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def cases_together(request):
    """Run all selected cases of a parametrized test concurrently, reporting each result separately.

    A small Spark job leaves most cores idle. Call ``cases_together(request, check)`` in the test;
    ``check`` receives the test's parameters as keyword arguments.
    """
    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(4)

    def run(test_request: pytest.FixtureRequest, check) -> None:
        for case in request.session.items:
            if (
                getattr(case, "function", None) is test_request.function
                and case.nodeid not in futures
            ):
                futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        futures[test_request.node.nodeid].result()

    yield run
    pool.shutdown(cancel_futures=True)
