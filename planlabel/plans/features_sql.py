"""DuckDB reference queries for ``planlabel.plans.features``."""

from planlabel.plans.common_sql import (
    CODE_COLUMNS,
    CLEAN_ACRONYM,
    TRAINING_SET_CTE,
    term_occurrences_sql,
    trim_sql,
    normalize_nulls_sql,
)
from planlabel.plans.profiles_sql import null_profile_sql

_FEATURES_CTE = f"""
{TRAINING_SET_CTE}, counts AS (
    SELECT record_id, term, count(*) AS occurrences
    FROM ({term_occurrences_sql("training", "record_id")}) GROUP BY ALL
), frequent AS (
    SELECT term, sum(occurrences)::BIGINT AS total_count, count(*) AS record_count
    FROM counts GROUP BY ALL ORDER BY total_count DESC, term LIMIT 500
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot, total_count, record_count,
        ln((1 + (SELECT count(*) FROM training)) / (1 + record_count)) + 1 AS idf
    FROM frequent
), weights AS (
    SELECT record_id, term, slot,
        occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY record_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
), memberships AS (
    SELECT record_id, unnest(['payer_name', 'state_name', 'acronym']) AS kind,
        unnest([payer_name, state_name, {CLEAN_ACRONYM}]) AS token
    FROM training
), features AS (
    SELECT kind, token, list_position(['term', 'payer_name', 'state_name', 'acronym'], kind) AS kind_order,
        (row_number() OVER (ORDER BY kind_order, token) - 1)::INT AS slot,
        (row_number() OVER (PARTITION BY kind ORDER BY token) - 1)::INT AS place
    FROM (SELECT kind, token FROM memberships UNION SELECT 'term', term FROM vocabulary)
), classes AS (
    SELECT coverage_status, (row_number() OVER (ORDER BY coverage_status) - 1)::INT AS label,
        count(*) AS records, 100 * count(*) / sum(count(*)) OVER () AS percent
    FROM training GROUP BY coverage_status
)"""

_NUMBERED_CODES_CTE = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({normalize_nulls_sql("raw_codes")}))"""

LOAD_TRAINING_SET = (
    f"WITH {TRAINING_SET_CTE} SELECT record_id, {CODE_COLUMNS} FROM training"
)

TRAINING_NULL_PROFILE = null_profile_sql("labelled_codes", CODE_COLUMNS)

PREPARE_MODEL_INPUTS = f"""
SELECT record_id, coalesce(payer_name, 'UNKNOWN') AS payer_name, coalesce(state_name, 'UNKNOWN') AS state_name,
    coalesce({CLEAN_ACRONYM}, '') AS acronym_clean,
    {trim_sql("lower(concat(expansion, ' ', explanation))")} AS combined_text
FROM ({normalize_nulls_sql("labelled_codes")})
"""

LABEL_CODES = f"WITH {_FEATURES_CTE} SELECT * FROM classes"

TEXT_TERMS = f"""
WITH {_FEATURES_CTE} SELECT record_id, term, len(string_split(term, ' '))::INT AS words, occurrences FROM counts
"""

TOP_VOCABULARY = f"WITH {_FEATURES_CTE} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"WITH {_FEATURES_CTE} SELECT record_id, term, weight FROM weights"

FEATURE_CATALOG = f"""
WITH {_FEATURES_CTE}
SELECT slot, kind, token, ['', 'PAYER NAME_', 'STATE NAME_', 'ACRONYM_clean_'][kind_order] || token AS feature_name
FROM features
"""

FEATURE_VECTORS = f"""
WITH {_FEATURES_CTE}, entries AS (
    SELECT record_id, slot, weight FROM weights
    UNION ALL
    SELECT record_id, slot, 1 FROM memberships JOIN features USING (kind, token)
)
SELECT record_id, label, (SELECT count(*)::INT FROM features) AS feature_count,
    list(slot ORDER BY slot) AS slots, list(weight ORDER BY slot) AS slot_values
FROM training JOIN classes USING (coverage_status) JOIN entries USING (record_id)
GROUP BY record_id, label
"""

ONE_HOT_REQUESTS = f"""
WITH {_FEATURES_CTE}
SELECT request_id, payer.place AS payer_index, state.place AS state_index, code.place AS acronym_index
FROM score_requests
LEFT JOIN features payer ON payer.kind = 'payer_name' AND payer.token = payer_name
LEFT JOIN features state ON state.kind = 'state_name' AND state.token = state_name
LEFT JOIN features code ON code.kind = 'acronym' AND code.token = {CLEAN_ACRONYM}
"""

FREQUENT_TERMS = f"""
WITH {_NUMBERED_CODES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS term_rank, term, count(*) AS estimated_count
FROM ({term_occurrences_sql("numbered", "line")}) GROUP BY term
QUALIFY term_rank <= 500
"""

EXACT_FEATURE_WIDTH = f"""
WITH {_NUMBERED_CODES_CTE}, tokens AS (
    SELECT line, unnest(['payer_name', 'state_name', 'acronym', 'term']) AS kind,
        unnest([payer_name, state_name, {CLEAN_ACRONYM}, NULL]) AS token
    FROM numbered
    UNION ALL
    SELECT line, 'term', term FROM ({term_occurrences_sql("numbered", "line")})
), dated AS (
    SELECT unnest([strftime(received_at, '%Y-%m'), 'all']) AS period, kind, token
    FROM tokens JOIN numbered USING (line)
)
SELECT period, kind, count(DISTINCT token) AS distinct_values FROM dated GROUP BY ALL
"""
