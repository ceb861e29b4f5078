import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from citytally.session import build_session, session_settings

pytest.register_assert_rewrite("tests.support")


SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Disable the C2 JIT compiler: its overhead does not pay off for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("citytally-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def started_checks():
    """Yield a thread pool and a dict of submitted futures, keyed by test item."""
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_checks):
    """Run `check(session, query)` concurrently for a test parametrised by `query`.

    Small queries spend most of their time in planning and leave cores idle, so the first case
    submits all selected cases, each in a separate session. Each case then waits for its own result.
    """
    pool, futures = started_checks

    def run(check):
        if request.node not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    query = item.callspec.params["query"]
                    futures[item] = pool.submit(check, spark.newSession(), query)
        futures[request.node].result()

    return run
