import os
from pathlib import Path

import pytest

from flowwarden.session import CHECKPOINT_SETTING, build_session
from tests import builders
from tests.checks import force_large_table_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_traffic(sample_folders):
    return str(sample_folders / "sf0.001")


@pytest.fixture(scope="session")
def traffic(sample_folders):
    return str(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return builders.edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows):
    return builders.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, awkward_rows):
    """Return a data directory where the model tables are populated and all other tables are empty."""
    models = {name: awkward_rows[name] for name in builders.MODEL_TABLES}
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_rows, []) | models
    )


@pytest.fixture
def tiny_pieces(monkeypatch):
    force_large_table_paths(monkeypatch)
