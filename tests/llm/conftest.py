import pytest

from skylag.llm.workers import share_package


@pytest.fixture(autouse=True)
def _package_on_workers(spark):
    share_package(spark)


@pytest.fixture()
def docs_of(spark):
    """Documents from (doc_id, text) rows, with a further column."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")

    return make
