import pytest

from grainwise import build_session
from tests.awkward import EDGE_CASE_ROWS
from tests.sample import SAMPLE_ROWS
from tests.support import LARGE_DATA_CONF, settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # The inputs are tiny, so fast JIT compilation matters more than optimised code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("sample"), **SAMPLE_ROWS)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "the team's warehouse")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
