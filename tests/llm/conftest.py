"""Shared fixtures: an edge-case DataFrame and a session with few partitions, since these tests run many tiny jobs."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, with_conflicting_columns


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 3)
    isolated_session.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    return isolated_session


@pytest.fixture(scope="session")
def odd(session) -> DataFrame:
    return with_conflicting_columns(create_documents(session, EDGE_CASE_ROWS))
