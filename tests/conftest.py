from __future__ import annotations

import os

import pytest

from gridloom.session import build_session
from gridloom.storage.warehouse import Warehouse
from tests.support.awkward import build_edge_case_tables
from tests.support.samples import write_data_folder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gridloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strict_spark(spark):
    """A session in a DST time zone, with automatic broadcast joins disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(scope="session")
def static_spark(spark):
    """A session without automatic broadcast joins or AQE, so only explicit salting can split a skewed key."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 16,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
    )
