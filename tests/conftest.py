import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from compsmith.queries.catalog import QUERIES
from compsmith.session import build_session
from compsmith.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import export_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A non-whole-hour UTC offset exposes date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake that falls back to the tables a test exports to ``lake.base``."""
    return Lake(spark, str(tmp_path / "lake"), base=str(tmp_path / "exports"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return export_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def started_queries():
    """Yield a thread pool and a cache of futures for the queries submitted to it."""
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_on(request, spark, started_queries, name):
    """Return a function that gets query ``name``'s result on a data directory as an Arrow table.

    Small queries spend most of their time waiting, so a test's first parametrized case submits the
    queries for all of its selected cases to run concurrently.
    """
    pool, futures = started_queries

    def run_query(query_name, data_dir):
        return QUERIES[query_name](spark.newSession(), data_dir).toArrow()

    def get_result(data_dir):
        cases = (
            item for item in request.session.items if item.function is request.function
        )
        for query_name in (case.callspec.params["name"] for case in cases):
            if (query_name, data_dir) not in futures:
                futures[query_name, data_dir] = pool.submit(
                    run_query, query_name, data_dir
                )
        return futures[name, data_dir].result()

    return get_result
