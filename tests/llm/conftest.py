"""Fixtures for the edge-case inputs that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of edge-case documents, split across several files and with conflicting column names."""
    data_dir = tmp_path_factory.mktemp("odd-documents")
    documents(spark, EDGE_CASE_ROWS, clashing=True).repartition(3).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory containing an empty documents table."""
    data_dir = tmp_path_factory.mktemp("no-documents")
    documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
