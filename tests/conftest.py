from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from shelfspark.session import open_session
from shelfspark.sources.files import FileSystemClient
from shelfspark.sources.warehouse import Warehouse
from tests.datasets import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.log.level": "ERROR",
    }
    session = open_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that fails a job just before its nth commit, after writing data."""

    @contextmanager
    def inject_commit_failure(nth: int = 1, error: type[Exception] = InterruptedError):
        original_create_text = FileSystemClient.create_text
        commit_counter = count(1)

        def create_text_or_fail(fs: FileSystemClient, path: str, text: str) -> None:
            if next(commit_counter) == nth:
                raise InterruptedError
            original_create_text(fs, path, text)

        with monkeypatch.context() as patcher, pytest.raises(error):
            patcher.setattr(FileSystemClient, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
