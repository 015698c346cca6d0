"""DuckDB SQL equivalents of the queries in ``planlabel.plans.labelling``."""

from planlabel.plans.common_sql import (
    CODE_COLUMNS,
    CLEAN_ACRONYM,
    RULED_CODES_CTE,
    trim_sql,
)

RESTRICTION_FLAGS = f"""
WITH {RULED_CODES_CTE}
SELECT record_id, pa AS acronym_pa, st AS acronym_st, status_pa, status_st FROM ruled
"""

STANDARDIZE_STATUSES = f"""
WITH {RULED_CODES_CTE}
SELECT status, status_class, count(*) AS row_count FROM ruled WHERE status IS NOT NULL GROUP BY ALL
"""

BASE_STATUSES = f"""
WITH {RULED_CODES_CTE}
SELECT status, base_class, count(*) AS row_count FROM ruled WHERE status IS NOT NULL GROUP BY ALL
"""

CLEAN_CODES = f"""
WITH {RULED_CODES_CTE}
SELECT record_id, payer_name, state_name, coalesce(acronym, '') AS acronym, expansion, explanation,
    cleaned_status AS coverage_status, if(cleaned_status = status_class, 'status', 'acronym') AS label_source
FROM ruled WHERE cleaned_status IS NOT NULL
"""

AUGMENT_CODES = f"""
WITH {RULED_CODES_CTE}
SELECT record_id, payer_name, state_name, {trim_sql("acronym")} AS acronym, expansion, explanation,
    augmented_status AS coverage_status
FROM ruled WHERE augmented_status IS NOT NULL
"""

CLEAN_THEN_AUGMENT = f"""
WITH {RULED_CODES_CTE}
SELECT record_id, {trim_sql("acronym")} AS acronym, cleaned_status,
    CASE
        WHEN token_st THEN 'Coverage with Conditions(ST Required)'
        WHEN token_pa THEN 'Coverage with Conditions(PA Required)'
        WHEN cleaned_status LIKE 'Covered with Condition%' THEN 'Coverage with Conditions'
        ELSE cleaned_status
    END AS coverage_status
FROM ruled WHERE cleaned_status IS NOT NULL AND complete
"""

REJECTED_CODES = f"""
WITH {RULED_CODES_CTE}, dropped AS (
    SELECT *, 'clean' AS job FROM ruled WHERE cleaned_status IS NULL
    UNION ALL
    SELECT *, 'augment' FROM ruled WHERE augmented_status IS NULL
)
SELECT record_id, job,
    CASE
        WHEN status IS NULL THEN 'missing_status'
        WHEN job = 'augment' AND NOT complete THEN 'missing_cell'
        ELSE 'unrecognized_status'
    END AS reason,
    list_where(string_split('{CODE_COLUMNS}', ', '), [cell IS NULL FOR cell IN [{CODE_COLUMNS}]]) AS missing_columns,
    left(status, 70) AS status_preview
FROM dropped
"""

EXPORT_CODES_CSV = f"""
SELECT * EXCLUDE (label_source) REPLACE (nullif(acronym, '') AS acronym) FROM ({CLEAN_CODES})
"""

MERGE_CURRENT_CODES = f"""
WITH {RULED_CODES_CTE}
SELECT payer_name, state_name, {CLEAN_ACRONYM} AS acronym_clean, record_id, cleaned_status AS coverage_status,
    coalesce(issued_at, received_at) AS effective_at
FROM ruled
WHERE cleaned_status IS NOT NULL AND payer_name IS NOT NULL AND state_name IS NOT NULL AND acronym_clean != ''
QUALIFY row_number() OVER (
    PARTITION BY payer_name, state_name, acronym_clean ORDER BY effective_at DESC, record_id DESC
) = 1
"""

CUSTOM_PHRASE_FLAGS = f"""
WITH {RULED_CODES_CTE}, wanted AS (
    SELECT DISTINCT flag, lower({trim_sql("phrase")}) AS literal FROM rule_phrases WHERE literal != ''
), texts AS (
    SELECT record_id, unnest([lower(expansion), lower(explanation)]) AS text FROM cells
)
SELECT record_id, flag, list(DISTINCT literal ORDER BY literal) AS phrases
FROM texts JOIN wanted ON CASE
    WHEN contains(text, literal)
    THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(literal) || '($|[^a-z0-9])')
END
GROUP BY ALL
"""
