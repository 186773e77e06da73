import os
from pathlib import Path

import pytest

from subtide.session import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Past DST transitions in this zone skipped midnight. Results must not depend on the zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the 1,200-account sample dataset, with its raw export and delivered files."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward") / "tables [1]")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
