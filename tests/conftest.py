from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from termwatch import FALL_2023
from termwatch.queries.inputs import stored_snapshot_of
from termwatch.session import create_session_builder
from tests.colleges import CollegeBuilder, make_dirty_college


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("termwatch-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time, which must not shift campus-local timestamps.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_values = {}

    def override_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(set_conf: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones would."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def nothing_is_small(set_conf: Callable[[str, object], None], many_tasks: None) -> None:
    """Disable auto-broadcast to plan as at scale, where student-level tables are too large to broadcast."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_dirty_college(seed=7).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return CollegeBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def snapshot(spark: SparkSession, sample_folder: str) -> DataFrame:
    return stored_snapshot_of(spark, sample_folder, FALL_2023)


@pytest.fixture
def college() -> CollegeBuilder:
    return CollegeBuilder()
