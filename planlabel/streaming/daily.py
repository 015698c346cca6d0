"""Streaming queries that maintain daily aggregate tables.

Running counts are kept in the state store, a few rows per day. There is no watermark because rows may arrive
months late and must still update the day they belong to. Each micro-batch overwrites the output table with the
running totals, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planlabel.functions.common import percent
from planlabel.operators import labelling, metrics
from planlabel.schema import STATUS
from planlabel.sources.versions import VersionedFolder
from planlabel.streaming.landing import start


def _start_aggregate_sink(
    totals_df: DataFrame,
    finalize_fn: Callable[[DataFrame], DataFrame],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    table = VersionedFolder(totals_df.sparkSession, f"{output_path}/figures")

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.write_snapshot(finalize_fn(batch_df))

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    return start(totals_df.sparkSession, writer, output_path, interval)


def read_daily_aggregates(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest snapshot written by either daily aggregate stream."""
    return VersionedFolder(spark, f"{output_path}/figures").read_latest()


def class_count_stream(
    codes: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks the six-class distribution by issue date, falling back to the received date."""

    def with_percent(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "percent",
            percent("row_count", F.sum("row_count").over(Window.partitionBy("day"))),
        )

    day = F.to_date(F.coalesce("issued_at", "received_at")).alias("day")
    totals_df = (
        labelling.clean(codes).groupBy(day, STATUS).agg(F.count("*").alias("row_count"))
    )
    return _start_aggregate_sink(totals_df, with_percent, output_path, interval)


def accuracy_stream(
    log: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks test precision and recall by day and label across all evaluations in a prediction log."""
    predictions_df = metrics.held_out_predictions(log).selectExpr(
        "*", "to_date(scored_at) AS day", "1L AS row_count"
    )
    totals_df = metrics.label_tallies(predictions_df, ["day"])
    return _start_aggregate_sink(
        totals_df, metrics.with_precision_and_recall, output_path, interval
    )
