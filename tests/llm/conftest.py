import pytest

from cyclestat.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def documents(spark):
    """Build a documents table, with a column whose name operators might use too."""

    def build(rows):
        full = [(i, text, lang, source, len(text or ""), "extra") for i, text, lang, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, size string")

    return build
