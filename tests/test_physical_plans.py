"""Test the physical plan properties that determine job performance at scale."""

import re
import threading
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from planlabel.functions.statuses import CLEAN_SCHEME
from planlabel.models.matrix import FINAL_TRIAL, TrainingMatrix
from planlabel.models.saved import load_model
from planlabel.operators import labelling, sheets
from planlabel.operators.features import FeatureSpace
from planlabel.plans import (
    features,
    inputs,
    metrics,
    profiles,
    runs,
    scoring,
    scoring_sql,
)
from planlabel.schema import INPUT_COLUMNS
from planlabel.sources.deliveries import read_deliveries
from planlabel.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [labelling.clean, labelling.augment, labelling.rejections]
)
def test_labelling_normalizes_status_once_without_shuffle(
    spark, handmade_dir, plan_of, job
):
    plan = plan_of(job(read_table(spark, handmade_dir, "raw_codes")))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert plan.count("lower(") == 1


def test_parses_files_once_without_shuffle(spark, handmade_dir, plan_of):
    parsed_sheets = sheets.Sheets.parse(
        read_deliveries(spark, table_path(handmade_dir, "code_files"))
    )
    plan = plan_of(parsed_sheets.ruled(CLEAN_SCHEME).labelled(CLEAN_SCHEME))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert plan.count("array_remove(") == 1


@pytest.fixture
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is subsequently written, collected or counted."""
    plans = []
    df_class = type(spark.range(0))
    explain_lock = threading.Lock()

    def with_plan_capture(action):
        def wrapper(df):
            with explain_lock:
                plans.append(plan_of(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for name in ("collect", "count"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return plans


def extract_exchanges(plans: list[str]) -> str:
    return "".join(
        re.findall(r"^\(\d+\) Exchange\n.*\n.*", "".join(plans), re.MULTILINE)
    )


def test_training_does_not_shuffle_text(spark, handmade_dir, plans_run):
    records = inputs.read_training_set(spark, handmade_dir)
    TrainingMatrix.build(records.union(records), []).balanced_examples([FINAL_TRIAL])
    assert "slot_values" in extract_exchanges(
        plans_run
    ) and "explanation" not in extract_exchanges(plans_run)


def test_broadcasts_small_lookups_when_payer_lookup_exceeds_threshold(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 50_000)
    records = session.range(20_000).selectExpr(
        "id AS record_id",
        "sha(string(id)) AS payer_name",
        *(f"string(id % 3) AS {column}" for column in INPUT_COLUMNS[1:]),
    )
    plan = plan_of(FeatureSpace.learn(records, [], 10).with_vectors(records))
    assert Counter(re.findall(r"^\(\d+\) (\w+)Join", plan, re.MULTILINE)) == {
        "BroadcastHash": 2,
        "SortMerge": 1,
    }


def test_scoring_runs_in_jvm_and_tokenizes_once(spark, handmade_dir, plan_of):
    plan = plan_of(
        load_model(spark, handmade_dir).predict(
            read_table(spark, handmade_dir, "score_requests")
        )
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert plan.count("regexp_extract_all(") == plan.count("aggregate(") == 1


@pytest.mark.parametrize(
    "query", [features.text_terms, features.tfidf_weights, features.approx_top_terms]
)
def test_texts_are_tokenized_once(spark, handmade_dir, plan_of, query):
    assert plan_of(query(spark, handmade_dir)).count("regexp_extract_all(") == 1


def test_category_joins_match_reference_sql_without_broadcast(
    spark, handmade_dir, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    vectors = scoring.apply_saved_features(session, handmade_dir)
    assert "Broadcast" not in plan_of(vectors)
    assert_same_rows(vectors, run_sql(scoring_sql.APPLY_SAVED_FEATURES, handmade_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, handmade_dir, plan_of):
    counts_plan = plan_of(profiles.acronym_refinement_counts(spark, handmade_dir))
    assert (
        "ReadSchema: struct<acronym:string,coverage_status:string,received_at:timestamp_ntz>"
        in counts_plan
    )
    assert "EqualTo(subset,test)" in plan_of(
        metrics.classification_report(spark, handmade_dir)
    )


@pytest.mark.parametrize(
    "query", [runs.select_best_candidates, profiles.rule_match_samples]
)
def test_applies_window_group_limit_before_shuffle(spark, handmade_dir, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, handmade_dir))
    )
