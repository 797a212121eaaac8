"""Pytest fixtures for the Spark session, shared test data and temporary warehouses."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskloom.operators.lookup import BROADCAST_LIMIT_SETTING
from riskloom.session import build_session
from riskloom.sources.storage import SHARED_FOLDER_SETTING
from riskloom.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}"
            ),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": f"{scratch_dir}/catalog",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(f"{scratch_dir}/shared")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the shared tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the path of a dataset of about 2,000 applicants, preferring the copy with extra nulls and duplicates."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def override_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(set_conf) -> None:
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    set_conf(BROADCAST_LIMIT_SETTING, -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
