"""Test the corpus queries against reference SQL, and check performance-critical properties of their plans."""

import duckdb
import pytest

from planlabel.llm import queries, queries_sql
from tests.comparing import assert_same_rows

STATEMENTS = {
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_copy_groups: queries_sql.EXACT_COPY_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(session, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table().to_pylist()
    assert_same_rows(query(session, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "costly"),
    [(queries.secret_spans, "AKIA"), (queries.quality_verdicts, "sort_array(")],
)
def test_native_queries_avoid_python_udfs_and_recomputation_when_filtered(
    session, sample_dir, capsys, query, costly
):
    result_df = query(session, sample_dir)
    plans = []
    for df in (result_df, result_df.where(f"{result_df.columns[1]} > 0")):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
    assert not any(name in plans[0] for name in ("Python", "Arrow", "Pandas"))
    assert plans[0].count(costly) == plans[1].count(costly) > 0
