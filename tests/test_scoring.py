"""Tests for saved-model scoring, evaluation and metrics."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from planlabel.jobs import scoring as jobs
from planlabel.models.saved import load_model
from planlabel.plans import scoring, scoring_sql
from planlabel.plans.metrics import approx_confidence_quantiles
from planlabel.schema import CONDITIONS_PA, TRAINING_CLASSES
from planlabel.sources.tables import read_table
from planlabel.sources.versions import VersionedFolder
from tests import handmade
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def model(spark, handmade_dir):
    return load_model(spark, handmade_dir)


@pytest.fixture(params=["handmade_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_written_documents(output: VersionedFolder) -> list[dict]:
    part_files = Path(output.latest(), "data").glob("part-*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def expected_documents(data_dir: str) -> dict[int, dict]:
    batches = run_sql(
        "SELECT batch_id, payer_name, state_name FROM score_batches", data_dir
    )
    documents = {
        batch.pop("batch_id"): batch | {"predictions": []} for batch in batches
    }
    for entry in run_sql(
        f"FROM ({scoring_sql.SCORE_CODE_BATCHES}) ORDER BY entry_no", data_dir
    ):
        batch_id = entry.pop("batch_id")
        _ = entry.pop("entry_no")
        documents[batch_id]["predictions"].append(
            entry | {"all_scores": dict(entry["all_scores"])}
        )
    return documents


def test_batch_documents(spark, data_dir):
    rows = scoring.batch_json_documents(spark, data_dir).collect()
    assert {
        row.batch_id: json.loads(row.document) for row in rows
    } == expected_documents(data_dir)
    assert all(
        row.prediction_count == len(json.loads(row.document)["predictions"])
        for row in rows
    )


def test_batch_job_writes_documents_counts_and_rejected_entries(
    spark, handmade_dir, model, tmp_path
):
    results_df = jobs.score_batches(
        model, read_table(spark, handmade_dir, "score_batches"), str(tmp_path)
    )
    output = VersionedFolder(spark, tmp_path)
    assert {
        document.pop("batch_id"): document
        for document in read_written_documents(output)
    } == expected_documents(handmade_dir)
    assert (
        sum(row.entries for row in output.read_latest("counts").collect())
        == results_df.count()
        == 6
    )
    assert sorted(row[:2] for row in output.read_latest("refused").collect()) == [
        (0, 2),
        (0, 3),
        (4, 1),
        (4, 2),
    ]


def test_request_job_writes_timestamped_documents_and_rejected_requests(
    spark, handmade_dir, model, tmp_path
):
    jobs.score_requests(
        model, read_table(spark, handmade_dir, "score_requests"), str(tmp_path)
    )
    output = VersionedFolder(spark, tmp_path)
    requests = handmade.score_requests()
    documents = read_written_documents(output)
    scored_requests = [
        (document["request_id"], *document["input"].values()) for document in documents
    ]
    assert sorted(scored_requests) == sorted(
        request[:6] for request in requests if request[3] is not None
    )
    assert all(document["metadata"]["timestamp"] for document in documents)
    assert sorted(output.read_latest("refused").collect()) == [
        request for request in requests if request[3] is None
    ]


def test_unseen_code_is_scored_by_intercepts_with_ties_broken_by_class_order(
    spark, model
):
    result = jobs.score_one(spark, model, "never seen")
    assert result["prediction"]["coverage_status"] == CONDITIONS_PA
    assert sum(result["prediction"]["confidence"].values()) == pytest.approx(
        1, abs=1e-3
    )
    assert result["metadata"]["total_features"] == 14


def test_score_list_matches_stored_batch_scoring(spark, handmade_dir, model):
    codes = [{"acronym": "PA", "expansion": "Prior approval"}] * 3
    document = jobs.score_list(
        spark, model, handmade.PAYERS[1], handmade.STATES[1], codes
    )
    assert document == expected_documents(handmade_dir)[1]


def test_single_model_without_features_scores_and_has_empty_version_comparison(
    spark, tmp_path
):
    tables = handmade.tables() | {
        "saved_models": handmade.saved_models()[:1],
        "saved_features": [],
        "stop_words": [],
    }
    for name, rows in tables.items():
        handmade.write_table(tmp_path / f"{name}.parquet", name, rows)
    counts = scoring.batch_prediction_counts(spark, str(tmp_path)).collect()
    assert {row.prediction for row in counts} == {CONDITIONS_PA}
    assert scoring.compare_model_versions(spark, str(tmp_path)).isEmpty()


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        load_model(spark, str(tmp_path))


def test_evaluation_summary_and_report_are_consistent(spark, data_dir):
    (summary,) = scoring.evaluate_saved_model(spark, data_dir).collect()
    (totals,) = run_sql(scoring_sql.EVALUATION_TOTALS, data_dir)
    assert (
        summary.train_rows + summary.test_rows,
        summary.set_aside,
        summary.correct,
    ) == tuple(totals.values())
    correct_count = (
        summary.train_accuracy * summary.train_rows
        + summary.test_accuracy * summary.test_rows
    )
    assert correct_count == pytest.approx(summary.correct)

    metrics = {
        row[:3]: row.value
        for row in scoring.evaluation_report(spark, data_dir).collect()
    }
    assert (
        sum(metrics[1, name, "records"] for name in TRAINING_CLASSES)
        == totals["evaluated"]
    )
    diagonal_sum = sum(metrics[4, name, name] for name in TRAINING_CLASSES)
    assert (
        metrics[2, summary.fit_status, "test_accuracy"]
        == diagonal_sum / summary.test_rows
    )
    for name in TRAINING_CLASSES:
        support = sum(metrics[4, name, predicted] for predicted in TRAINING_CLASSES)
        assert (
            metrics[3, name, "support"]
            == support
            == round(metrics[1, name, "records"] / 5)
        )
        assert metrics[3, name, "recall"] == metrics[4, name, name] / support


def test_confidence_quantiles_are_within_rank_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "prediction_log")
        .filter("subset = 'test'")
        .dropna()
        .collect()
    ):
        groups[row.predicted, row.actual == row.predicted].append(row.confidence)
    estimates = approx_confidence_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:2]]
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[3:], strict=True
        ):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
