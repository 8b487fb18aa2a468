import os
from pathlib import Path

import pytest

from rollcall.session import build_session
from rollcall.sources import scratch
from rollcall.sources.warehouse import Warehouse
from tests.tables import TABLE_SCHEMAS, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table except ``key_ring`` is empty."""
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {
        "key_ring": generate_edge_case_tables(seed=7)["key_ring"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["larger", "awkward"])
def estimated_dir(request):
    """Like ``data_dir``, but with enough rows for approximate counts to differ from exact ones."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch_folders(monkeypatch):
    """Record the scratch directory of every table materialized during the test."""
    created_paths = []
    original_scratch_folder = scratch.scratch_folder

    def spy_scratch_folder(spark, label):
        folder = original_scratch_folder(spark, label)
        created_paths.append(Path(folder.path.removeprefix("file:")))
        return folder

    monkeypatch.setattr(scratch, "scratch_folder", spy_scratch_folder)
    return created_paths
