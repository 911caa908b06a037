import pytest

from tests.chains import make_dirty_dataset, make_cyclic_demand_dataset
from tests.support import write_inputs
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a directory of input tables containing malformed and edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **make_dirty_dataset())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """Return a directory of input tables in which each month's demand determines the next."""
    return write_inputs(
        tmp_path_factory.mktemp("planted"), **make_cyclic_demand_dataset()
    )
