"""Shared Spark session and store fixtures."""

import os
from pathlib import Path

import pytest

from grantwatch.operators.sizing import BROADCAST_BYTES, HOT_KEY_ROWS
from grantwatch.session import build_session
from grantwatch.sources.store import Store

pytest.register_assert_rewrite("tests.support")

SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -Xms2g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"

# On tiny inputs, code generation takes longer than interpreted execution.
NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# Force tiny inputs to use the query plans meant for large, skewed tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "5",
}


def _create_session_variant(session, settings):
    variant = session.newSession()
    for name, value in settings.items():
        variant.conf.set(name, value)
    return variant


@pytest.fixture(scope="session")
def spark_as_deployed(tmp_path_factory):
    """Build the recommended session. Its time zone has a DST gap on 2024-03-31, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark(spark_as_deployed):
    return _create_session_variant(spark_as_deployed, NO_CODEGEN_SETTINGS)


@pytest.fixture(scope="session")
def spark_as_if_huge(spark_as_deployed):
    return _create_session_variant(
        spark_as_deployed, NO_CODEGEN_SETTINGS | LARGE_SCALE_SETTINGS
    )


@pytest.fixture(scope="session", params=["spark", "spark_as_if_huge"])
def any_spark(request):
    """Run a test once with the query plans for small inputs and once with those for large inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample fleet datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample fleets sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
