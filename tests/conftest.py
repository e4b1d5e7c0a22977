import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from orderloom.session import build_session, session_settings
from orderloom.sources.tables import Site
from tests.awkward import generate_edge_case_tables
from tests.support import assert_declared_types, assert_matches_sql, write_tables

# Force cluster-style plans on small inputs (multiple partitions, no broadcast joins) and use a time zone far from UTC.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short for full JIT optimization to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture
def site(tmp_path) -> Site:
    return Site.under(str(tmp_path))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, samples, awkward_dir, empty_dir, specified_queries
) -> Iterator[dict[str, Future]]:
    """Compare queries against their reference SQL on one dataset.

    Comparisons run concurrently because each one leaves most cores idle. The test module must provide
    `specified_queries`, a mapping of name to (query, SQL statement).
    """
    data_dir = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]

    def check_query(name: str) -> None:
        session, (query, statement) = spark.newSession(), specified_queries[name]
        with session_settings(
            session, CLUSTER_SETTINGS if data_dir == awkward_dir else {}
        ):
            result = query(session, data_dir)
            assert_matches_sql(result, data_dir, statement)
            assert_declared_types(name, result)

    selected_tests = [
        test for test in request.session.items if test.parent is request.node
    ]
    cases = [
        test.callspec.params
        for test in selected_tests
        if "comparisons" in test.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
