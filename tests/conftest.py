import os

import pytest

from grantmill.session import get_session, run_concurrently
from tests.releases import HANDCRAFTED_TABLES, generate_messy_tables, write_tables
from tests.support import assert_matches_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Allow two attempts per task so tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def hand_made_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hand_made"), HANDCRAFTED_TABLES)


@pytest.fixture(scope="session")
def on_every_release(spark, sample_dir, messy_dir, empty_dir):
    """Run a check concurrently against the sample, messy and empty data releases."""
    return lambda check: run_concurrently(
        spark, check, [sample_dir, messy_dir, empty_dir]
    )


@pytest.fixture(scope="session")
def agrees_with_sql(spark, on_every_release):
    def compare(query, sql):
        on_every_release(
            lambda folder: assert_matches_sql(query(spark, folder), sql, folder)
        )

    return compare


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and auto-broadcast joins so small inputs act like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
