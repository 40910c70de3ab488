import os

import pytest

from postmood.session import build_session
from postmood.sources.resources import load_labeller, load_preparer, load_scorer
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A folder of small tables with edge-case rows; see ``odd_tables``."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def preparer(spark, odd_dir):
    return load_preparer(spark, odd_dir)


@pytest.fixture(scope="session")
def scorer(spark, odd_dir):
    return load_scorer(spark, odd_dir, odd_dir)


@pytest.fixture(scope="session")
def label_content(spark, odd_dir):
    return load_labeller(spark, odd_dir)
