"""Test each Spark query against its DuckDB reference SQL, where one exists."""

import pytest

from planlabel.plans import (
    features,
    features_sql,
    labelling,
    labelling_sql,
    metrics,
    metrics_sql,
    profiles,
    profiles_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
)
from tests.comparing import assert_same_rows, run_sql

MODULES = {
    labelling: labelling_sql,
    profiles: profiles_sql,
    features: features_sql,
    scoring: scoring_sql,
    metrics: metrics_sql,
    runs: runs_sql,
}
STATEMENTS = {
    getattr(query_module, name.lower()): statement
    for query_module, sql_module in MODULES.items()
    for name, statement in vars(sql_module).items()
    if getattr(getattr(query_module, name.lower(), None), "__module__", None)
    == query_module.__name__
} | {features.approx_top_terms: features_sql.FREQUENT_TERMS}


@pytest.mark.parametrize("folder", ["handmade_dir", "sample_dir"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(STATEMENTS[query], data_dir)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["handmade_dir", "sample_dir"])
def test_approx_feature_width_is_within_tolerance_of_exact_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = {
        (period, kind): n
        for period, kind, n in features.approx_feature_width(spark, data_dir).collect()
    }
    exact_counts = run_sql(features_sql.EXACT_FEATURE_WIDTH, data_dir)
    assert estimates == pytest.approx(
        {(row["period"], row["kind"]): row["distinct_values"] for row in exact_counts},
        rel=0.03,
    )


def test_monthly_retention_is_independent_of_session_time_zone(spark, handmade_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    expected = run_sql(profiles_sql.MONTHLY_RETENTION, handmade_dir)
    assert_same_rows(profiles.monthly_retention(session, handmade_dir), expected)
