import os
from pathlib import Path

import pytest

from storylink.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from storylink.session import create_session
from tests.odd_archive import EdgeCaseGenerator, write_archive
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Some tests use individual values larger than 100 MB.
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Fail on an implicit cross join in any step of a job.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample archives")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths on small data: disable broadcast joins and salt hot keys."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_SETTING: "-1",
    }
    with settings(spark, {**no_broadcast_conf, ROWS_PER_SALT_SETTING: "5"}):
        yield
