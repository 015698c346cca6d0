"""Clean CSV sheets as they arrive in a landing folder.

Each micro-batch commits its cleaned records, ledger entries and quarantined files as one atomic version
in its own folder. A batch replayed after a restart is skipped if that version exists. Batches never read
the output of earlier batches. Files must be moved into the landing folder atomically and never modified there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planlabel.functions.statuses import CLEAN_SCHEME
from planlabel.operators.sheets import ACCEPTED, Sheets
from planlabel.runtime import task_count
from planlabel.sources import filesystem
from planlabel.sources.csv_tables import CSV_FILE_OPTIONS
from planlabel.sources.deliveries import to_deliveries
from planlabel.sources.scratch import temporary_tables
from planlabel.sources.versions import (
    DATA,
    VersionedFolder,
    read_versions,
    write_tables,
)
from planlabel.streaming.landing import (
    MAX_FILES_PER_TRIGGER,
    read_batch_file_uris,
    start,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LEDGER_SCHEMA = "file_id bigint, encoding string, verdict string, rows_written bigint, rows_dropped bigint"


def _batch_folder(
    spark: SparkSession, output_path: str, number: int | str
) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_path}/increments/{number}")


def _list_published_batches(spark: SparkSession, output_path: str) -> list[str]:
    batch_ids = filesystem.list_child_names(
        spark, f"{output_path}/increments", "[0-9]*"
    )
    return [
        folder
        for batch_id in batch_ids
        if (folder := _batch_folder(spark, output_path, batch_id).latest())
    ]


def clean_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    interval: str | None = None,
    files_per_increment: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start a query that cleans each CSV file under ``landing_path`` exactly once, even across restarts."""
    reader = (
        _file_listing_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    stream_df = reader.options(
        **CSV_FILE_OPTIONS, maxFilesPerTrigger=files_per_increment
    ).load(landing_path)
    writer = stream_df.writeStream.foreachBatch(
        partial(_publish_batch, landing_path, output_path)
    )
    return start(stream_df.sparkSession, writer, output_path, interval)


def _file_listing_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that lists a micro-batch's files with one task per core instead of one per file."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@temporary_tables()
def _publish_batch(
    landing_path: str, output_path: str, files: DataFrame, number: int
) -> None:
    spark = files.sparkSession
    batch_output = _batch_folder(spark, output_path, number)
    if batch_output.latest():
        return
    # Open each of the many small files only once, and choose the partition count from their total size.
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = task_count(
        spark, total_bytes, least_per_task=512 << 10, most_per_task=64 << 20
    )
    deliveries_df = to_deliveries(
        files, read_batch_file_uris(spark, output_path, number), landing_path
    )
    sheets = (
        Sheets.parse(deliveries_df.repartition(num_partitions, "file_id"))
        .ruled(CLEAN_SCHEME)
        .stored()
    )
    with batch_output.publish() as folder:
        write_tables(
            folder,
            {
                DATA: sheets.labelled(CLEAN_SCHEME),
                "refused": sheets.refused(),
                "ledger": _entries(sheets),
            },
        )


def _entries(sheets: Sheets) -> DataFrame:
    written_counts_df = sheets.labelled(CLEAN_SCHEME).groupBy("file_name").count()
    file_stats_df = sheets.files.join(written_counts_df, "file_name", "left").fillna(
        0, "count"
    )
    rows_dropped_expr = (
        f"if(verdict = '{ACCEPTED}', records - count, 0) AS rows_dropped"
    )
    return file_stats_df.selectExpr(
        "file_id", "encoding", "verdict", "count AS rows_written", rows_dropped_expr
    )


def ledger(spark: SparkSession, output_path: str) -> DataFrame:
    """Return one row per source file with its encoding, validation result, and written and dropped row counts."""
    return read_versions(
        spark, _list_published_batches(spark, output_path), "ledger", _LEDGER_SCHEMA
    )


def read_cleaned_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the cleaned records from all committed micro-batches."""
    return read_versions(spark, _list_published_batches(spark, output_path))


def read_quarantined_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the quarantined files with their raw content and validation result."""
    return read_versions(spark, _list_published_batches(spark, output_path), "refused")
