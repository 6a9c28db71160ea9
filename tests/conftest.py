import os
from pathlib import Path

import pytest

from freightloom.session import build_session
from freightloom.sources.tables import InputTables
from tests import awkward, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Some tests repeatedly remove shuffle output, forcing stage retries.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Results must not depend on daylight saving time or locale-specific case conversion.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable auto-broadcast and partition coalescing to plan small tables like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return rows.write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rows.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward_inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    """Return a factory that writes the given rows as input tables, leaving other tables empty."""

    def create_inputs(**tables):
        return InputTables(
            spark, rows.write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
        )

    return create_inputs
