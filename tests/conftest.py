import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stridelake.session import SHORT_JOB_SETTINGS
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from tests.awkward import generate_edge_case_tables
from tests.support import as_if_huge, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every query on more data and settings",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    settings = {
        **SHORT_JOB_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        "awkward_dir",
        pytest.param("sample_dir", marks=pytest.mark.thorough),
        pytest.param("empty_dir", marks=pytest.mark.thorough),
    ]
)
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def awkward(spark, awkward_dir):
    return LandingData(spark, awkward_dir)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def salted(spark):
    with as_if_huge(spark):
        yield
