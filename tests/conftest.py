import os

import pytest

from lapsewise import Warehouse, build_session
from tests.odd_extracts import write_edge_case_extracts

pytest.register_assert_rewrite("tests.comparing")

# Tests run thousands of tiny jobs on a local disk, where parallel file listing and the JVM's
# optimizing JIT compiler cost more time than they save.
_FAST_LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            **_FAST_LOCAL_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with a tiny broadcast threshold to force shuffles, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "400b")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_extracts(data_dir)
    return data_dir


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
