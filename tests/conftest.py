import os

import pytest

from logweir.session import build_session
from logweir.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "logweir-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a non-UTC zone with daylight saving to verify results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories, for the provided datasets and two generated ones."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    provided_dirs = {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")}
    return {
        **provided_dirs,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
