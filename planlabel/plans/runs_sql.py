"""DuckDB SQL equivalents of the queries in ``planlabel.plans.runs``."""

_RANKED_FITS_CTE = """
ranked AS (
    SELECT *, if(list_count(fold_scores) = len(fold_scores), fold_scores, NULL) AS whole_scores,
        list_avg(whole_scores) AS cv_mean, list_stddev_pop(whole_scores) AS cv_std,
        if(test_accuracy IS NULL, NULL, row_number() OVER (
            PARTITION BY run_id ORDER BY test_accuracy DESC NULLS LAST, list_order, fit_id
        ))::INT AS test_rank
    FROM candidate_fits
), winners AS (
    SELECT *, train_accuracy - test_accuracy AS train_test_gap, train_accuracy - cv_mean AS train_cv_gap,
        CASE
            WHEN train_accuracy IS NULL THEN NULL
            WHEN train_accuracy < 0.85 THEN 'UNDERFITTED'
            WHEN train_test_gap > 0.05 THEN 'OVERFITTED'
            ELSE 'WELL-FITTED'
        END AS fit_status
    FROM ranked WHERE test_rank = 1
)"""

COMPARE_CANDIDATES = f"""
WITH {_RANKED_FITS_CTE}
SELECT fit_id, run_id, model_name, cv_mean, cv_std, test_accuracy, fit_seconds, test_rank FROM ranked
"""

SELECT_BEST_CANDIDATES = f"""
WITH {_RANKED_FITS_CTE}
SELECT run_id, fit_id, model_name, train_accuracy, test_accuracy, cv_mean, train_test_gap, train_cv_gap, fit_status
FROM winners
"""

TRACK_TRAINING_RUNS = f"""
WITH {_RANKED_FITS_CTE}, entries AS (
    SELECT run_id, fit_id, 'child' AS scope, entry.*
    FROM (FROM ranked SEMI JOIN winners USING (run_id)), LATERAL (VALUES
        ('tag', 'model_type', NULL::DOUBLE, model_name),
        ('metric', 'cv_accuracy_mean', cv_mean, NULL),
        ('metric', 'cv_accuracy_std', cv_std, NULL),
        ('metric', 'train_accuracy', train_accuracy, NULL),
        ('metric', 'test_accuracy', test_accuracy, NULL),
        ('metric', 'training_time_s', fit_seconds, NULL)
    ) entry(kind, name, number_value, text_value)
    UNION ALL
    SELECT run_id, fit_id, 'parent', entry.*
    FROM winners, LATERAL (VALUES
        ('tag', 'best_model', NULL::DOUBLE, model_name),
        ('tag', 'fit_status', NULL, fit_status),
        ('param', 'tfidf_max_features', 500, NULL),
        ('param', 'test_size', 0.2, NULL),
        ('param', 'cv_folds', 5, NULL),
        ('param', 'random_state', 42, NULL),
        ('param', 'num_classes', 5, NULL),
        ('param', 'train_samples', train_rows, NULL),
        ('param', 'test_samples', test_rows, NULL),
        ('metric', 'best_test_accuracy', test_accuracy, NULL),
        ('metric', 'best_train_accuracy', train_accuracy, NULL),
        ('metric', 'best_cv_accuracy_mean', cv_mean, NULL),
        ('metric', 'train_test_gap', train_test_gap, NULL),
        ('metric', 'train_cv_gap', train_cv_gap, NULL)
    ) entry(kind, name, number_value, text_value)
)
SELECT * FROM entries WHERE number_value IS NOT NULL OR text_value IS NOT NULL
"""

REGISTER_BEST_MODELS = f"""
WITH {_RANKED_FITS_CTE}, versions AS (
    SELECT model_version, NULL AS run_id, NULL AS fit_id, metrics.model_name, metrics.test_accuracy,
        saved_at AS trained_at
    FROM saved_models
    UNION ALL
    SELECT (SELECT coalesce(max(model_version), 0) FROM saved_models)
            + row_number() OVER (ORDER BY started_at, run_id),
        run_id, fit_id, model_name, test_accuracy, started_at
    FROM winners
)
SELECT *, model_version = max(model_version) OVER () AS is_latest FROM versions
"""
