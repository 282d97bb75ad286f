"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def odd_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 1),
        (3, 0, 1),
        (7, None, None),
        (8, 5, 5),
        (None, 0, 1),
        (99, 0, 1),
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    )
