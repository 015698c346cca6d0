"""Streaming queries that deduplicate redelivered records and write each one exactly once.

Valid and quarantined rows share one Parquet sink, partitioned by ``outcome``, so they commit atomically.
Duplicates can arrive arbitrarily late, so deduplication by ID uses no watermark. State therefore grows with
the number of records and is stored in RocksDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planlabel.functions.statuses import AUGMENT_SCHEME
from planlabel.models.saved import SavedModel
from planlabel.operators import labelling
from planlabel.operators.scoring import as_fraction
from planlabel.schema import CODE_COLUMNS, INPUT_COLUMNS, STATUS
from planlabel.sources.tables import SCHEMAS
from planlabel.streaming.landing import start

KEPT = "kept"
QUARANTINED = "quarantined"

_CODES_SCHEMA = f"{SCHEMAS['labelled_codes']}, reason string"
_PREDICTIONS_SCHEMA = f"{SCHEMAS['score_requests']}, model_version bigint, prediction string, probability double"


def _start_outcome_sink(
    df: DataFrame, is_valid: Column, output_path: str, interval: str | None
) -> StreamingQuery:
    routed_df = df.withColumn("outcome", F.when(is_valid, KEPT).otherwise(QUARANTINED))
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output_path}/rows")
    )
    return start(df.sparkSession, writer, output_path, interval)


def _read_by_outcome(
    spark: SparkSession, output_path: str, schema: str, outcome: str
) -> DataFrame:
    df = spark.read.schema(f"{schema}, outcome string").parquet(f"{output_path}/rows")
    return df.filter(F.col("outcome") == outcome).drop("outcome")


def augment_stream(
    codes: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming sheet rows to the five-class training table. Rejected rows are quarantined with their raw values."""
    deduplicated_df = codes.select("record_id", *CODE_COLUMNS).dropDuplicates(
        ["record_id"]
    )
    labelled_df = labelling.apply_rules(
        deduplicated_df.withColumn("typed", F.struct(*CODE_COLUMNS)), AUGMENT_SCHEME
    )
    is_valid = F.isnull("reason")
    column_exprs = {name: F.col(f"typed.{name}") for name in CODE_COLUMNS}
    column_exprs["acronym"] = F.when(
        is_valid, AUGMENT_SCHEME.tidy_acronym("acronym")
    ).otherwise(column_exprs["acronym"])
    column_exprs[STATUS] = F.coalesce("label", column_exprs[STATUS])
    output_df = (
        labelled_df.select("*", "augment.*")
        .withColumns(column_exprs)
        .select("record_id", *CODE_COLUMNS, "reason")
    )
    return _start_outcome_sink(output_df, is_valid, output_path, interval)


def read_augmented_codes(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the labelled records written by ``augment_stream``."""
    return _read_by_outcome(spark, output_path, _CODES_SCHEMA, KEPT).drop("reason")


def read_quarantined_codes(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the records quarantined by ``augment_stream``, including the rejection reason."""
    return _read_by_outcome(spark, output_path, _CODES_SCHEMA, QUARANTINED)


def score_stream(
    model: SavedModel,
    requests: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming requests, deduplicating retries by ``request_id``. Requests with a null acronym are quarantined."""
    is_valid = F.isnotnull("acronym")
    predictions_df = model.predict(requests.dropDuplicates(["request_id"])).select(
        "request_id",
        *INPUT_COLUMNS,
        "requested_at",
        F.lit(model.version).cast("bigint").alias("model_version"),
        F.when(is_valid, F.col("prediction")).alias("prediction"),
        F.when(is_valid, as_fraction(F.col("probability"))).alias("probability"),
    )
    return _start_outcome_sink(predictions_df, is_valid, output_path, interval)


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the predictions written by ``score_stream``."""
    return _read_by_outcome(spark, output_path, _PREDICTIONS_SCHEMA, KEPT).drop(
        *INPUT_COLUMNS
    )


def read_quarantined_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the requests quarantined by ``score_stream``."""
    return _read_by_outcome(spark, output_path, SCHEMAS["score_requests"], QUARANTINED)
