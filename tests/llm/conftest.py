import pytest


@pytest.fixture
def documents(spark):
    """Builds a small documents table from (doc_id, text) pairs."""

    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + extra)

    return build
