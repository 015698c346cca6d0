"""DuckDB SQL equivalents of the queries in ``planlabel.plans.scoring``."""

from planlabel.plans.common_sql import (
    CLEAN_ACRONYM,
    RULED_CODES_CTE,
    term_occurrences_sql,
    trim_sql,
    upper_sql,
    normalize_nulls_sql,
)


def score_sql(source_sql: str, acronym: str = CLEAN_ACRONYM, age: int = 0) -> str:
    """Build SQL that adds features and predictions to a query, using the model ``age`` versions before the latest."""
    return f"""
    WITH inputs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS line FROM ({source_sql})
    ), model AS (
        FROM saved_models ORDER BY model_version DESC LIMIT 1 OFFSET {age}
    ), features AS (
        FROM saved_features SEMI JOIN model USING (model_version)
    ), raw_weights AS (
        SELECT line, slot, count(*) * any_value(idf) AS raw
        FROM ({term_occurrences_sql("inputs", "line")}) JOIN features ON kind = 'term' AND token = term GROUP BY ALL
    ), memberships AS (
        SELECT line, unnest(['payer_name', 'state_name', 'acronym']) AS kind,
            unnest([payer_name, state_name, {acronym}]) AS token
        FROM inputs
    ), entries AS (
        SELECT line, slot, raw / sqrt(sum(raw * raw) OVER (PARTITION BY line)) AS value FROM raw_weights
        UNION ALL
        SELECT line, slot, 1 FROM memberships JOIN features USING (kind, token)
    ), vectors AS (
        SELECT line, list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS slot_values,
            list(DISTINCT kind) AS kinds
        FROM entries JOIN features USING (slot) GROUP BY line
    ), contributions AS (
        SELECT line, generate_subscripts(weights, 1) AS place, value * unnest(weights) AS amount
        FROM (
            SELECT line, value, weights FROM entries JOIN features USING (slot)
            UNION ALL
            SELECT line, 1, (SELECT intercepts FROM model) FROM inputs
        )
    ), scores AS (
        SELECT line, place, exp(sum(amount) - max(sum(amount)) OVER (PARTITION BY line)) AS odds
        FROM contributions GROUP BY line, place
    ), outcomes AS (
        SELECT line, list(odds ORDER BY place) AS all_odds, sum(odds) AS total,
            min(place) FILTER (odds = 1) AS winner
        FROM scores GROUP BY line
    )
    SELECT inputs.* EXCLUDE (line), coalesce(slots, []) AS slots, coalesce(slot_values, []) AS slot_values,
        coalesce(kinds, []) AS kinds, (SELECT model FROM model) AS model,
        (SELECT count(*)::INT FROM features) AS total_features,
        [odds / total FOR odds IN all_odds] AS probabilities,
        (SELECT classes FROM model)[winner] AS prediction, 1 / total AS probability
    FROM inputs JOIN outcomes USING (line) LEFT JOIN vectors USING (line)
    """


SCORABLE_REQUESTS = "FROM score_requests WHERE acronym IS NOT NULL"

_SCORED_ENTRIES = score_sql(
    """
    SELECT batch_id, entry_no, payer_name, state_name, code.acronym, code.expansion, code.explanation
    FROM (SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1)::INT AS entry_no FROM score_batches)
    WHERE code.acronym IS NOT NULL
    """,
    acronym=upper_sql("acronym"),
)

APPLY_SAVED_FEATURES = (
    f"SELECT request_id, slots, slot_values FROM ({score_sql('FROM score_requests')})"
)

UNSEEN_INPUT_REPORT = f"""
SELECT date_trunc('month', requested_at)::DATE AS month, count(*) AS requests,
    count(*) FILTER ('payer_name' NOT IN kinds) AS unseen_payer,
    count(*) FILTER ('state_name' NOT IN kinds) AS unseen_state,
    count(*) FILTER ('acronym' NOT IN kinds) AS unseen_acronym,
    count(*) FILTER ('term' NOT IN kinds) AS no_known_term,
    count(*) FILTER (len(kinds) = 4) AS fully_known
FROM ({score_sql("FROM score_requests")}) GROUP BY ALL
"""

SCORE_SINGLE_REQUESTS = f"""
SELECT request_id,
    struct_pack(
        coverage_status := prediction, confidence := map(model.classes, [round(p, 4) FOR p IN probabilities])
    ) AS prediction,
    struct_pack(payer_name, state_name, acronym, expansion, explanation) AS input,
    struct_pack(model_type := model.model_type, total_features := total_features) AS metadata,
    model.metrics AS model_evaluation
FROM ({score_sql(SCORABLE_REQUESTS)})
"""

SCORE_CODE_BATCHES = f"""
SELECT batch_id, entry_no, acronym, coalesce(expansion, '') AS expansion, prediction,
    round(100 * probability, 2) AS confidence,
    map(model.classes, [round(100 * p, 2) FOR p IN probabilities]) AS all_scores
FROM ({_SCORED_ENTRIES})
"""

BATCH_PREDICTION_COUNTS = f"""
SELECT batch_id, prediction, payer_name, state_name, count(*) AS entries, min(entry_no) AS first_entry_no
FROM ({_SCORED_ENTRIES}) GROUP BY ALL
"""

PREDICT_UNLABELLED_CODES = f"""
WITH {RULED_CODES_CTE}
SELECT record_id, if(status IS NULL, 'missing_status', 'unrecognized_status') AS reason, prediction, probability
FROM ({score_sql("FROM ruled WHERE cleaned_status IS NULL AND acronym IS NOT NULL")})
"""

RULES_VERSUS_MODEL = f"""
WITH {RULED_CODES_CTE}
SELECT payer_name, count(*) AS row_count, count(*) FILTER (prediction = augmented_status) AS agreeing_rows,
    agreeing_rows / row_count AS agreement,
    count(*) FILTER (prediction != augmented_status AND probability > 0.95) AS confident_conflicts
FROM ({score_sql("FROM ruled WHERE augmented_status IS NOT NULL")}) GROUP BY payer_name
"""

COMPARE_MODEL_VERSIONS = f"""
WITH earlier AS (
    SELECT payer_name, state_name, acronym, expansion, explanation, prediction AS old_prediction,
        probability AS old_probability
    FROM ({score_sql(SCORABLE_REQUESTS, age=1)})
)
SELECT old_prediction, prediction AS new_prediction, count(*) AS requests,
    avg(old_probability) AS old_mean_probability, avg(probability) AS new_mean_probability
FROM ({score_sql("FROM earlier")}) GROUP BY ALL
"""

# Evaluation metrics that are independent of the train/test split.
EVALUATION_TOTALS = f"""
WITH judged AS (
    SELECT *, {trim_sql("coverage_status")} AS actual FROM ({score_sql(normalize_nulls_sql("labelled_codes"))})
)
SELECT count(*) FILTER (list_contains(model.classes, actual)) AS evaluated, count(*) - evaluated AS set_aside,
    count(*) FILTER (actual = prediction) AS correct
FROM judged
"""
