import os
from pathlib import Path

import pytest

from gradtrail.session import build_session, settings
from gradtrail.sources.store import StoredTable
from tests.awkward_tables import write_edge_case_tables
from tests.support import SMALL_TASK_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables for a small school network."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_tasks(spark):
    with settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the named table's next commit fail after its data files are written."""

    def inject_commit_failure(name: str) -> None:
        original_commit = StoredTable._commit

        def fail_once(table: StoredTable, state) -> None:
            if not table.path.endswith(f"/{name}"):
                return original_commit(table, state)
            monkeypatch.setattr(StoredTable, "_commit", original_commit)
            raise InterruptedError(f"stopped while writing {name}")

        monkeypatch.setattr(StoredTable, "_commit", fail_once)

    return inject_commit_failure
