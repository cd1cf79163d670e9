import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (ids count from 0) or (id, text) pairs."""

    def build(texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    """Folders of tables: a small export, and one with nulls and repeated rows."""
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"
