"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns
from tests.support.fixtures import session_settings


@pytest.fixture(autouse=True)
def generated_code_compiles(spark):
    """Fail on codegen errors, which Spark would otherwise log before using a slower fallback."""
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_data) -> dict[int, str]:
    docs = spark.read.parquet(f"{sample_data('sf0.001')}/documents.parquet")
    return dict(docs.select("doc_id", "text").orderBy("doc_id").collect())
