"""Helpers for streaming files from a landing directory and starting checkpointed queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from planlabel.sources import filesystem
from planlabel.sources.tables import SCHEMAS

MAX_FILES_PER_TRIGGER = 1000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_path`` so it can resume after a restart.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it processes all available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        return triggered_writer.option(
            "checkpointLocation", f"{output_path}/progress"
        ).start()


def read_batch_file_uris(
    spark: SparkSession, output_path: str, batch_id: int
) -> DataFrame:
    """Read the ``uri`` of each file in a micro-batch from the checkpoint's file source log."""
    log_path = f"{output_path}/progress/sources/0/{batch_id}"
    log_df = spark.read.json(
        log_path if filesystem.exists(spark, log_path) else f"{log_path}.compact",
        "path string, batchId bigint",
    )
    return log_df.filter(f"batchId = {batch_id}").selectExpr("path AS uri")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default new queries to the RocksDB state store without overriding existing session settings."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
