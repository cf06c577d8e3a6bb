import pytest

from quire.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quire-llm-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) tuples."""
    def make(rows):
        full = [(*row, *(None,) * (3 - len(row))) for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string")
    return make
