import pytest
from hypothesis import settings

from syncframe.llm.corpus import BROADCAST_ROWS_SETTING
from syncframe.operators.scan import MIN_SLICE_ROWS_SETTING

settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def shuffled(spark):
    """Return a session with broadcasts disabled, so small corpora exercise large-corpus code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session
