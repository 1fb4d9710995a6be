import pytest

from barkeep.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Local mode; the shared folder comes from the session's spark.checkpoint.dir
    # (a local session without one gets a temporary folder).
    session = build_session("local[*]", app_name="barkeep-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
