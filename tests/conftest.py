import os

import pytest

from syncframe.operators.scan import MIN_SLICE_ROWS_SETTING
from syncframe.session import build_session
from syncframe.sources.store import BUCKETS_SETTING
from tests.odd_data import EdgeCaseGenerator
from tests.snapshots import Dataset, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    session.conf.set(BUCKETS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale, such as 'sf0.01', to its snapshot path in TEST_DATA_DIR."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(strained, tmp_path_factory):
    return Dataset(
        strained,
        write_snapshot(tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(1).tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_snapshot(tmp_path_factory.mktemp("empty")))
