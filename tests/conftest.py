import os
from pathlib import Path

import pytest

from tallyhouse import build_session
from tallyhouse.plans.ordering import MIN_SLICE_ROWS_SETTING
from tests.rough_data import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def fine_slices(settings):
    """Force small tables to use the query plans that handle skewed groups in large tables."""
    settings(MIN_SLICE_ROWS_SETTING, 1)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to a sample dataset with all tables, covering about 60 games."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory):
    """Return the path to small random tables with many nulls, ties and orphaned foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )
