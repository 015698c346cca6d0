"""DuckDB SQL equivalents of the queries in ``planlabel.plans.metrics``."""

from planlabel.plans.common_sql import FIVE_CLASSES

HELD_OUT_CTE = """
held_out AS (FROM prediction_log WHERE subset = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL)"""

_LABELS_CTE = f"""
{HELD_OUT_CTE}, labels AS (
    SELECT *, (row_number() OVER (PARTITION BY evaluation_id ORDER BY label) - 1)::INT AS number
    FROM (SELECT evaluation_id, actual AS label FROM held_out UNION SELECT evaluation_id, predicted FROM held_out)
)"""

ACCURACY_BY_EVALUATION = """
SELECT evaluation_id, count(*) - count(hit) AS skipped_rows,
    count(hit) FILTER (subset = 'train') AS train_rows, count(hit) FILTER (subset = 'test') AS test_rows,
    count(*) FILTER (hit AND subset = 'train') / nullif(train_rows, 0) AS train_accuracy,
    count(*) FILTER (hit AND subset = 'test') / nullif(test_rows, 0) AS test_accuracy,
    train_accuracy - test_accuracy AS train_test_gap
FROM (SELECT *, actual = predicted AS hit FROM prediction_log) GROUP BY evaluation_id
"""

DIAGNOSE_FIT = f"""
WITH findings AS (
    SELECT *, list_where(
        ['low_train', 'low_test', 'large_gap'],
        [train_accuracy < 0.85, test_accuracy < 0.85, train_test_gap > 0.05]
    ) AS problems
    FROM ({ACCURACY_BY_EVALUATION}) WHERE train_test_gap IS NOT NULL
)
SELECT evaluation_id, train_accuracy, test_accuracy, train_test_gap,
    CASE WHEN 'large_gap' IN problems THEN 'OVERFITTED' WHEN problems = [] THEN 'WELL-FITTED' ELSE 'UNDERFITTED'
    END AS fit_status,
    if(problems = [], ['consistent', 'no_gap', 'generalizes'], problems) AS details,
    CASE fit_status
        WHEN 'UNDERFITTED' THEN ['more_complexity', 'more_features', 'less_regularization']
        WHEN 'OVERFITTED' THEN ['less_complexity', 'more_regularization', 'more_data']
        ELSE ['ready', 'no_changes']
    END AS recommendations
FROM findings
"""

CONFUSION_MATRIX = f"""
WITH {HELD_OUT_CTE}, spread AS (
    SELECT *, unnest({FIVE_CLASSES}) AS name FROM held_out
    WHERE actual IN {FIVE_CLASSES} AND predicted IN {FIVE_CLASSES}
)
SELECT evaluation_id, name AS actual,
    count(*) FILTER (actual = name AND predicted = 'Coverage with Conditions') AS as_conditions,
    count(*) FILTER (actual = name AND predicted = 'Coverage with Conditions(PA Required)') AS as_pa,
    count(*) FILTER (actual = name AND predicted = 'Coverage with Conditions(ST Required)') AS as_st,
    count(*) FILTER (actual = name AND predicted = 'Covered') AS as_covered,
    count(*) FILTER (actual = name AND predicted = 'Not Covered') AS as_not_covered
FROM spread GROUP BY evaluation_id, name
"""

OBSERVED_CONFUSION_CELLS = f"""
WITH {_LABELS_CTE}
SELECT a.evaluation_id, a.label AS actual, p.label AS predicted, a.number AS actual_index,
    p.number AS predicted_index, count(row_no) AS row_count
FROM labels a JOIN labels p USING (evaluation_id)
LEFT JOIN held_out h ON h.evaluation_id = a.evaluation_id AND h.actual = a.label AND h.predicted = p.label
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELS_CTE}, tallies AS (
    SELECT evaluation_id, label, count(*) FILTER (actual = label) AS support,
        count(*) FILTER (actual = label AND predicted = label) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM labels JOIN held_out USING (evaluation_id) GROUP BY evaluation_id, label
)
SELECT evaluation_id, 'class' AS row_kind, label, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM tallies
UNION ALL
SELECT evaluation_id, 'average', 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM tallies GROUP BY evaluation_id
UNION ALL
SELECT evaluation_id, 'average', 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM tallies GROUP BY evaluation_id
UNION ALL
SELECT evaluation_id, 'accuracy', 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM tallies GROUP BY evaluation_id
"""

CLASS_METRIC_ROWS = f"""
SELECT evaluation_id, label,
    regexp_replace(replace(label, ' ', '_'), '[()]', '', 'g')
        || unnest(['_precision', '_recall', '_f1-score', '_support']) AS metric_name,
    unnest([precision_score, recall_score, f1_score, support::DOUBLE]) AS metric_value
FROM ({CLASSIFICATION_REPORT}) WHERE row_kind != 'accuracy'
"""

CONFIDENCE_LEVELS = f"""
WITH {HELD_OUT_CTE}
SELECT evaluation_id,
    CASE
        WHEN confidence IS NULL THEN 'none'
        WHEN confidence > 95 THEN 'above_95'
        WHEN confidence > 70 THEN 'above_70'
        WHEN confidence > 60 THEN 'above_60'
        ELSE 'up_to_60'
    END AS level,
    count(*) AS row_count, avg((actual = predicted)::INT) AS accuracy, avg(confidence) AS mean_confidence
FROM held_out GROUP BY ALL
"""
