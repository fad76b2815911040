import tempfile

import pytest

from trailwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "trailwatch-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trailwatch-tests-"))
    yield session
    session.stop()
