"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from planlabel.models.matrix import TrainingMatrix
from planlabel.plans.inputs import build_training_matrix
from planlabel.runtime import session_builder
from tests import handmade

# The tests run many short jobs, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("planlabel-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def handmade_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("handmade")
    for table_name, rows in handmade.tables().items():
        handmade.write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def handmade_matrix(spark, handmade_dir) -> TrainingMatrix:
    return build_training_matrix(spark, handmade_dir)


@pytest.fixture(scope="session")
def sample_matrix(spark, sample_dir) -> TrainingMatrix:
    return build_training_matrix(spark, sample_dir)
