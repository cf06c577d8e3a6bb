import os

import pytest

from quire.session import build_session

TABLES = ["mentor_sessions", "booking_changes", "platform_users", "subject_areas", "user_regions", "survey_responses"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quire-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folders():
    base = os.environ["TEST_DATA_DIR"]
    return [name for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(base, name))]


@pytest.fixture(scope="session", params=_sample_folders())
def root(request):
    return data_root(request.param)


@pytest.fixture(scope="session")
def duck(root):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield con
    con.close()
