import pytest

from orderloom.session import session_settings


@pytest.fixture(autouse=True, scope="module")
def small_batches(spark):
    """Use few tasks and small Arrow batches so that words, cells and documents span batch boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")
