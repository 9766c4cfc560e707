import os
from pathlib import Path

import pytest

from eventlake.session import get_or_create_session
from tests.awkward import make_edge_case_tables
from tests.helpers import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = get_or_create_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """An archive of a few thousand events."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """A small archive of edge cases: ties, duplicates, nulls and boundary values."""
    return write_archive(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)
