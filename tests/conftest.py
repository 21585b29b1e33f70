import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.session import build_session
from shoptrail.sinks.warehouse import Warehouse
from tests.shop import generate_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def restarted(spark, warehouse):
    """Return a factory that simulates a restart by reopening the warehouse with the same files and an empty catalog."""
    return lambda: Warehouse(spark, f"test_{uuid.uuid4().hex}", warehouse.location)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test, to inspect query plans that a job does not return."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory Derby database private to this process."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("empty"),
        **{table: [] for table in generate_edge_case_shop()},
    )
