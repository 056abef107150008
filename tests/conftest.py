import os
from pathlib import Path

import pytest

from railtide.operators.skew import MIN_SPLIT_ROWS_SETTING
from railtide.session import get_or_create_session
from tests import odd_network
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "railtide-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set(
            "spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_network.tables())


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcast joins and lower the hot-key threshold."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_SPLIT_ROWS_SETTING: 50}
    ):
        yield
