import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_market
from tests.support import write_table
from tickerloom.schemas import TABLE_SCHEMAS

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone far from UTC so that code that depends on the session time zone fails.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The suite runs thousands of tiny queries, so compilation dominates execution time.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(name):
    """Return the path of a standard test dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_market.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
