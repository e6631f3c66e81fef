import os
from pathlib import Path

import pytest

from emberline import build_session
from emberline.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_table


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the queries are tested on",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving so that tests fail if a result depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("emberline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the directory of generated tables for the selected scale factor."""
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a directory of generated tables large enough to evaluate a model on held-out rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with a few hand-written edge-case rows."""
    directory = tmp_path_factory.mktemp("odd")
    for table_name in SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", table_name, EDGE_CASE_ROWS[table_name]
        )
    return str(directory)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
