"""Spark session and data fixtures shared by all tests."""

import os

import pytest

from starmart.operators import skew
from starmart.session import build_session
from starmart.sources.store import TableStore
from tests.compare import collect_sorted_rows
from tests.shop import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Use a zone with daylight saving time to expose any time zone dependence.
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session that plans small tables as if they were large: no broadcasts, hot keys split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(skew.HOT_KEY_BYTES_CONF, "0")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    """Run a test with both the small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(spark, tmp_path):
    """A source with customer 1, product 1 and their lookups, but no orders."""
    return Shop.with_basics(spark, tmp_path / "source")


@pytest.fixture
def ask(spark, shop):
    """A helper that runs a predefined query on the shop's current data and returns sorted rows."""

    def run_query(query, *columns):
        return collect_sorted_rows(query(spark, shop.source().folder), *columns)

    return run_query
