"""Test that streaming output matches batch output despite late data, duplicate deliveries and restarts."""

import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from planlabel.models.saved import load_model
from planlabel.plans import labelling_sql, scoring_sql
from planlabel.plans.files import clean_code_files
from planlabel.streaming import daily, files, records
from planlabel.streaming.landing import read_landing
from tests import by_hand, handmade
from tests.comparing import assert_same_rows, run_sql


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, tmp_path) -> Callable:
    """Return a function that streams half of a table's shuffled rows, simulates a crash, and restarts with the rest."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def run_with_restart(
        table: str, start_stream: Callable[..., StreamingQuery]
    ) -> str:
        rows = handmade.tables()[table]
        random.Random(0).shuffle(rows)
        for half in (0, 1):
            if half:
                delete_last_commit(output_dir)
            handmade.write_table(landing_dir / f"{half}.parquet", table, rows[half::2])
            start_stream(
                read_landing(session, str(landing_dir), table), str(output_dir)
            ).awaitTermination()
        return str(output_dir)

    return run_with_restart


def test_each_record_is_augmented_or_quarantined_exactly_once(
    spark, handmade_dir, replay
):
    output_dir = replay("raw_codes", records.augment_stream)
    valid_rows = run_sql(
        f"SELECT DISTINCT * FROM ({labelling_sql.AUGMENT_CODES})", handmade_dir
    )
    assert_same_rows(records.read_augmented_codes(spark, output_dir), valid_rows)
    valid_ids = {row["record_id"] for row in valid_rows}
    rejected_rows = {row[:7] for row in handmade.raw_codes() if row[0] not in valid_ids}
    assert_same_rows(
        [
            row[:7]
            for row in records.read_quarantined_codes(spark, output_dir).collect()
        ],
        rejected_rows,
    )


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, handmade_dir, replay
):
    model = load_model(spark, handmade_dir)
    output_dir = replay(
        "score_requests",
        lambda requests_df, path: records.score_stream(model, requests_df, path),
    )
    scored_sql = scoring_sql.score_sql(scoring_sql.SCORABLE_REQUESTS)
    columns = "request_id, requested_at, model.model_version, prediction, round(probability, 4) AS probability"
    expected = run_sql(f"SELECT DISTINCT {columns} FROM ({scored_sql})", handmade_dir)
    assert_same_rows(records.read_predictions(spark, output_dir), expected)
    rejected_requests = {
        request for request in handmade.score_requests() if request[3] is None
    }
    assert_same_rows(
        records.read_quarantined_requests(spark, output_dir).collect(),
        rejected_requests,
    )


def test_late_rows_are_counted_by_event_date(spark, handmade_dir, replay):
    output_dir = replay("raw_codes", daily.class_count_stream)
    event_dates = {row[0]: (row[-2] or row[-1]).date() for row in handmade.raw_codes()}
    cleaned_rows = run_sql(labelling_sql.CLEAN_CODES, handmade_dir)
    counts = Counter(
        (event_dates[row["record_id"]], row["coverage_status"]) for row in cleaned_rows
    )
    totals = Counter(day for day, _ in counts.elements())
    expected = [
        (day, label, count, 100 * count / totals[day])
        for (day, label), count in counts.items()
    ]
    assert_same_rows(daily.read_daily_aggregates(spark, output_dir).collect(), expected)


def test_daily_precision_and_recall(spark, replay):
    output_dir = replay("prediction_log", daily.accuracy_stream)
    test_rows = [
        (row[-1].date(), *row[3:5])
        for row in handmade.prediction_log()
        if row[2] == "test" and all(row[3:5])
    ]
    support = Counter((day, actual) for day, actual, _ in test_rows)
    predictions = Counter((day, predicted) for day, _, predicted in test_rows)
    correct = Counter(
        (day, actual) for day, actual, predicted in test_rows if actual == predicted
    )
    expected = []
    for key in support | predictions:
        scores = correct[key] / (predictions[key] or 1), correct[key] / (
            support[key] or 1
        )
        expected.append((*key, support[key], predictions[key], correct[key], *scores))
    assert_same_rows(daily.read_daily_aggregates(spark, output_dir).collect(), expected)


def test_same_filename_in_different_dirs_is_ingested_separately_without_reading_prior_batches(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    for index, content in enumerate(
        ["Coverage Status\nYes\nNo\nhm\n", "", "Coverage Status\nYes\n"]
    ):
        (landing_dir / f"month+{index}").mkdir(parents=True)
        (landing_dir / f"month+{index}" / "1.csv").write_text(content)
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(files, "read_versions")
            patch.delattr(files.filesystem, "listed_files")
            files.clean_stream(
                spark, str(landing_dir), str(output_dir)
            ).awaitTermination()
    entries = {
        row.file_id: row[2:] for row in files.ledger(spark, str(output_dir)).collect()
    }
    assert sorted(entries.values()) == [
        ("accepted", 1, 0),
        ("accepted", 2, 1),
        ("empty", 0, 0),
    ]


def test_each_file_is_cleaned_exactly_once(spark, handmade_dir, tmp_path):
    landing_dir = tmp_path / "landing zone"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    input_files = list(enumerate(handmade.SHEETS, 1))
    for new_files in (input_files[5:6], input_files[:5] + input_files[6:]):
        if output_dir.exists():
            delete_last_commit(output_dir)
        for file_id, content in new_files:
            (landing_dir / f"{file_id}__same name.csv").write_bytes(content)
        files.clean_stream(
            spark, str(landing_dir), str(output_dir), files_per_increment=6
        ).awaitTermination()

    expected = []
    for file_id, content in input_files:
        sheet = by_hand.read_sheet(content)
        written_count = sum(
            by_hand.clean(record) is not None for record in sheet.records
        )
        expected.append(
            (
                file_id,
                sheet.encoding,
                sheet.verdict,
                written_count,
                len(sheet.records) - written_count,
            )
        )
    assert sorted(files.ledger(spark, str(output_dir)).collect()) == expected
    batch_df = clean_code_files(spark, handmade_dir)
    assert_same_rows(
        files.read_cleaned_records(spark, str(output_dir)).select(batch_df.columns),
        batch_df,
    )
    quarantined_files = files.read_quarantined_files(spark, str(output_dir)).collect()
    assert sorted(row.file_id for row in quarantined_files) == [
        entry[0] for entry in expected if entry[2] != "accepted"
    ]
