import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.site import Deployment
from tallyhouse.session import MIN_HOT_KEY_ROWS, build_session, session_defaults
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small datasets trigger skew handling."""
    with session_defaults(spark, {MIN_HOT_KEY_ROWS: "80"}):
        yield


@pytest.fixture
def site(spark: SparkSession, tmp_path) -> Deployment:
    return Deployment(spark, str(tmp_path / "site"))
