import os
from pathlib import Path

import pytest

from tests.support.messy import write_messy_tables
from touchline.scaling.segments import TASK_ROWS_CONFIG_KEY
from touchline.session import build_session, session_settings


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit and Arrow batch size so that small inputs exercise skew handling and batching."""
    with session_settings(
        spark,
        {
            TASK_ROWS_CONFIG_KEY: "23",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        },
    ):
        yield
