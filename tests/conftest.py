import os
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.odd_tables import roughen_tables, write_table
from tonearm.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the unmodified sf0.001 dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory) -> str:
    """Copy the sf0.01 dataset, adding nulls to nullable columns, extra duplicates and edge-case payloads."""
    directory = tmp_path_factory.mktemp("tables")
    roughen_tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), directory)
    return str(directory)


@pytest.fixture
def make_tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory. Omitted values are null."""

    def write_tables(**tables: list[dict]) -> str:
        directory = tmp_path_factory.mktemp("made")
        for name, rows in tables.items():
            write_table(directory, name, rows)
        return str(directory)

    return write_tables


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")
