import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerline.plans.catalog import QUERIES
from ledgerline.session import build_session
from ledgerline.settings import MIN_SLICE_ROWS, overridden


@pytest.fixture(scope="session")
def spark():
    """A session with an unusual time zone and no _SUCCESS markers to catch reliance on defaults."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold and disable auto-broadcast to test skew paths on small data."""
    settings = {MIN_SLICE_ROWS.key: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(spark, settings):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that tests can inspect the row distribution."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_path(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def run_queries(spark):
    """Return a function that runs the queries of all selected tests using the requesting fixture.

    Queries run concurrently because they are mostly idle on small tables. Each future resolves to
    the query's DataFrame and its rows as an Arrow table.
    """

    def run(request: pytest.FixtureRequest, data_dir: Path | str) -> dict[str, Future]:
        def execute_query(name: str) -> tuple:
            result = QUERIES[name](spark, str(data_dir))
            return result, result.toArrow()

        tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        with ThreadPoolExecutor(4) as pool:
            query_names = [item.callspec.params["name"] for item in tests]
            return {name: pool.submit(execute_query, name) for name in query_names}

    return run
