"""Scoring jobs. Each run publishes a new version of its output directory, superseding the previous one."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from planlabel.models.saved import SavedModel
from planlabel.operators import scoring
from planlabel.runtime import run_concurrently
from planlabel.sources.scratch import materialize
from planlabel.sources.tables import SCHEMAS, create_local_dataframe
from planlabel.sources.versions import DATA, VersionedFolder


def score_requests(
    model: SavedModel, requests: DataFrame, output_path: str
) -> DataFrame:
    """Score individual requests and return their nested results.

    Writes one JSON document per result to ``data``, and requests rejected for a missing acronym to ``refused``.
    """
    spark = requests.sparkSession
    results = materialize(scoring.request_results(requests, model))
    with VersionedFolder(spark, output_path).publish() as version_dir:
        run_concurrently(
            spark,
            lambda: _write_documents(scoring.with_scoring_time(results), version_dir),
            lambda: scoring.refused(requests).write.parquet(f"{version_dir}/refused"),
        )
    return results


def score_batches(model: SavedModel, batches: DataFrame, output_path: str) -> DataFrame:
    """Score batches of codes and return one row per scored entry.

    Writes one JSON document per batch to ``data``, prediction counts by batch and class to
    ``counts``, and entries rejected for a missing acronym to ``refused``.
    """
    spark = batches.sparkSession
    results = materialize(scoring.entry_results(batches, model))
    with VersionedFolder(spark, output_path).publish() as version_dir:
        run_concurrently(
            spark,
            lambda: _write_documents(
                scoring.batch_documents(batches, results), version_dir
            ),
            lambda: scoring.prediction_counts(results).write.parquet(
                f"{version_dir}/counts"
            ),
            lambda: scoring.refused(scoring.batch_entries(batches)).write.parquet(
                f"{version_dir}/refused"
            ),
        )
    return results


def export_batch_documents(
    model: SavedModel, batches: DataFrame, output_path: str
) -> DataFrame:
    """Score batches, write only their JSON documents, and return the documents."""
    documents = materialize(
        scoring.batch_documents(batches, scoring.entry_results(batches, model))
    )
    with VersionedFolder(batches.sparkSession, output_path).publish() as version_dir:
        _write_documents(documents, version_dir)
    return scoring.as_json(documents)


def _write_documents(documents: DataFrame, version_dir: str) -> None:
    documents.write.options(**scoring.KEEP_NULL_MEMBERS).json(f"{version_dir}/{DATA}")


def propose_labels(model: SavedModel, codes: DataFrame, output_path: str) -> DataFrame:
    """Write predicted classes for codes that the rules can't label, separately from rule-labelled codes."""
    return VersionedFolder(codes.sparkSession, output_path).write(
        scoring.proposals(codes, model)
    )


def score_one(
    spark: SparkSession, model: SavedModel, acronym: str, **fields: str | None
) -> dict:
    """Score one code and return its nested result. ``fields`` may set the payer, state, expansion and explanation."""
    request = create_local_dataframe(
        spark,
        [{"request_id": 1, "acronym": acronym, **fields}],
        SCHEMAS["score_requests"],
    )
    result = scoring.with_scoring_time(scoring.request_results(request, model)).drop(
        "request_id"
    )
    return result.first().asDict(recursive=True)


def score_list(
    spark: SparkSession,
    model: SavedModel,
    payer_name: str,
    state_name: str,
    codes: Sequence[Mapping[str, str]],
) -> dict:
    """Score codes (dicts with an acronym and optional expansion and explanation) and return the batch document."""
    payload = {
        "batch_id": 1,
        "payer_name": payer_name,
        "state_name": state_name,
        "codes": codes,
    }
    batch = create_local_dataframe(spark, [payload], SCHEMAS["score_batches"])
    documents = scoring.batch_documents(batch, scoring.entry_results(batch, model))
    return json.loads(scoring.as_json(documents).first().document)
