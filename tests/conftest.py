"""Shared pytest fixtures."""

import os
from contextlib import contextmanager

import pytest

from tapehouse.session import build_session
from tapehouse.sources import files
from tapehouse.sources.lakehouse import Lakehouse
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tapehouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual UTC offset, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def crash_at(monkeypatch):
    """Return a context manager that fails a table's writes just before commit and expects the error."""
    original_rename = files.rename

    @contextmanager
    def expect_crash(table_name):
        def failing_rename(spark, source, target):
            if f"/{table_name}/" in target:
                raise OSError("simulated crash")
            original_rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(files, "rename", failing_rename)
            yield

    return expect_crash


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write(
        tmp_path_factory.mktemp("odd"),
        odd_data.EdgeCaseMarketGenerator(seed=1).tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})
