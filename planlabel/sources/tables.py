"""Input table schemas and readers, plus helpers for moving small tables between Python and Spark."""

import itertools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planlabel.runtime import task_count
from planlabel.sources import filesystem

_CODE_FIELDS = "acronym string, expansion string, explanation string"
_INPUT_FIELDS = f"payer_name string, state_name string, {_CODE_FIELDS}"
MODEL_METRICS_SCHEMA = (
    "struct<model_name string, test_accuracy double, train_accuracy double, cv_accuracy_mean double, "
    "cv_accuracy_std double, training_time double, fit_status string>"
)
SCHEMAS = {
    "raw_codes": (
        f"record_id bigint, {_INPUT_FIELDS}, coverage_status string, unnamed_6 string, "
        "issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "code_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "labelled_codes": f"record_id bigint, {_INPUT_FIELDS}, coverage_status string",
    "score_requests": f"request_id bigint, {_INPUT_FIELDS}, requested_at timestamp_ntz",
    "score_batches": (
        f"batch_id bigint, payer_name string, state_name string, codes array<struct<{_CODE_FIELDS}>>, "
        "submitted_at timestamp_ntz"
    ),
    "prediction_log": (
        "evaluation_id bigint, row_no bigint, subset string, actual string, predicted string, "
        "confidence double, scored_at timestamp_ntz"
    ),
    "candidate_fits": (
        "fit_id bigint, run_id bigint, started_at timestamp_ntz, list_order int, model_name string, "
        "train_rows bigint, test_rows bigint, fold_scores array<double>, train_accuracy double, "
        "test_accuracy double, fit_seconds double"
    ),
    "saved_models": (
        "model_version bigint, model_type string, classes array<string>, intercepts array<double>, "
        f"metrics {MODEL_METRICS_SCHEMA}, saved_at timestamp_ntz"
    ),
    "saved_features": (
        "model_version bigint, slot int, kind string, token string, idf double, weights array<double>"
    ),
    "stop_words": "word string",
    "rule_phrases": "flag string, phrase string",
}

MAX_LOOKUP_ROWS = 200_000
_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 64 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a named table, repartitioning it as needed for expensive per-row processing. See ``spread``."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition the DataFrame read from ``path`` if it has too few files to use all cores.

    Inputs with at least one file or full split per core are returned unchanged to avoid shuffling large tables.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = [
        size
        for _, size in itertools.islice(
            filesystem.iter_data_files(spark, path), num_cores
        )
    ]
    num_partitions = task_count(
        spark, sum(file_sizes), _MIN_TASK_BYTES, _MAX_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if len(file_sizes) < num_partitions <= num_cores
        else df
    )


def collect_lookup_table(
    df: DataFrame, description: str, limit: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect a bounded lookup table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted stop words from a Parquet table's ``word`` column."""
    words_df = spark.read.schema(SCHEMAS["stop_words"]).parquet(path).dropna()
    return sorted(row.word for row in collect_lookup_table(words_df, "stop words"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts (missing keys become null). Reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
