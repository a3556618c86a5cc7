import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings

from halfstar.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import force_large_table_plans

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in an unusual time zone to catch results that depend on the session time zone."""
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Provide a runner that calls `func(**params)` concurrently for all selected cases and returns this case's result.

    Jobs on tiny tables are dominated by single-threaded query planning, so several can run in parallel.
    """

    def run(func):
        if request.node.nodeid not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes.update(
                    {
                        case.nodeid: pool.submit(func, **case.callspec.params)
                        for case in cases
                    }
                )
        return outcomes[request.node.nodeid].result()

    return run


@pytest.fixture(params=["small routes", "large routes"])
def either_route(request, spark):
    """Run a test with the default size thresholds, and again with thresholds that force the large-table plans."""
    if request.param == "small routes":
        yield
    else:
        with force_large_table_plans(spark, group_rows=4):
            yield
