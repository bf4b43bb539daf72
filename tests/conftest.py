import os
from pathlib import Path

import pytest

from depotflow.schemas import INPUT_SCHEMAS
from depotflow.session import (
    MIN_SLICE_ROWS_SETTING,
    CHECKPOINT_DIR_SETTING,
    build_session,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_parquet_file, with_settings

# Disable auto-broadcast and use tiny slices so small tables exercise the large-input code paths.
LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(f"{tmp_dir}/shared")
    return session


@pytest.fixture
def as_if_large(spark):
    with with_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_rows.items():
        add_parquet_file(folder, table_name, rows[::2])
        add_parquet_file(folder, table_name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        add_parquet_file(folder, table_name, [])
    return str(folder)
