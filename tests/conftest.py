from __future__ import annotations

import os

import pytest

from parcelscope.session import build_session, session_settings
from tests.building import generate_edge_case_tables, six_orders, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def six_orders_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("six_orders"), six_orders())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing, so that groups span partitions as they do on large datasets."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def daylight_saving_zone(spark):
    """Use a session time zone in which midnight on 2018-11-04 falls in a daylight saving gap."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        yield
