import os

import pytest

from quotemill.session import start_session
from tests import awkward_market
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with cluster-like task retries and a non-UTC zone to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*,4]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.log.level": "ERROR",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic market input tables with about 80 symbols."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of realistic market input tables with about 800 symbols."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small input tables with many ties, nulls, duplicates and boundary cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_market.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
