"""DuckDB reference queries for ``click_features``. Out-of-fold target encodings are computed separately for each fold."""

from sparkmine.plans.click_features import (
    COUNTED_FIELDS,
    ENCODED_FIELDS,
    PROFILE_COLUMNS,
    SEQUENCE_FIELDS,
)
from sparkmine.plans.clicks import INDICATORS
from sparkmine.plans.clicks_sql import CLASSES, CLEAN_CLICKS, USER_ROSTER

_BASE_CTES = f"clicks AS ({CLEAN_CLICKS}), roster AS ({USER_ROSTER})"
_CLICK_ORDER_BY = "ORDER BY time, creative_id, click_times"


def _unpivot_sql(table: str, id_columns: str, fields: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{f}' AS field, {f}::BIGINT AS value FROM {table}"
        for f in fields
    )


def _audience_share_ctes(events_table: str) -> str:
    return f"""
    tokens AS ({_unpivot_sql(f"{events_table} JOIN roster USING (user_id)", "user_id, age, gender, fold", ENCODED_FIELDS)}),
    shares AS (
        SELECT field, value, own::INT AS fold, count(*) AS n,
               {", ".join(f"avg(({target} = {label})::INT) AS {target}_{label}" for target, label in CLASSES)}
        FROM tokens JOIN range(6) folds(own) ON fold != own AND fold != 5 GROUP BY field, value, own)"""


_DISTINCT_VISITS = f"(SELECT DISTINCT user_id, {', '.join(ENCODED_FIELDS)} FROM clicks)"
_FIRST_CLICKS_CTES = f"""
    kept AS (SELECT *, row_number() OVER (PARTITION BY user_id {_CLICK_ORDER_BY}) AS place
             FROM clicks SEMI JOIN roster USING (user_id) QUALIFY place <= 128),
    looked_up AS (
        SELECT user_id, place, kept.field, vocab_id, vector
        FROM ({_unpivot_sql("kept", "user_id, place", SEQUENCE_FIELDS)}) kept
        LEFT JOIN token_vectors known ON known.field = kept.field AND token = value::VARCHAR)"""

CLICKER_PROFILES = f"""
SELECT user_id, count(*) AS user_id__size,
       {", ".join(f"count(DISTINCT {field}) AS user_id_{field}_unique" for field in COUNTED_FIELDS)},
       sum(click_times)::BIGINT AS user_id_click_times_sum, avg(click_times) AS user_id_click_times_mean,
       coalesce(stddev_samp(click_times), -1) AS user_id_click_times_std
FROM ({CLEAN_CLICKS}) GROUP BY user_id
"""

USER_ACTIVITY_PROFILE = f"""
SELECT user_id, {", ".join(f"coalesce({name}, -1) AS {name}" for name in PROFILE_COLUMNS)}
FROM ({USER_ROSTER}) LEFT JOIN ({CLICKER_PROFILES}) USING (user_id)
"""

_AUDIENCE_MEAN_COLUMNS = ", ".join(
    f"coalesce(avg({name}) FILTER (field = '{field}'), -1) AS {name}_{field}_mean"
    for field in ENCODED_FIELDS
    for name in INDICATORS
)
USER_FEATURE_TABLE = f"""
WITH {_BASE_CTES}, {_audience_share_ctes(_DISTINCT_VISITS)},
mix AS (SELECT user_id, {_AUDIENCE_MEAN_COLUMNS} FROM (SELECT user_id FROM roster) LEFT JOIN tokens USING (user_id)
        LEFT JOIN shares USING (field, value, fold) GROUP BY user_id)
SELECT * FROM ({USER_ACTIVITY_PROFILE}) JOIN mix USING (user_id)
"""

USER_CLICK_SEQUENCES = f"""
WITH {_BASE_CTES}
SELECT user_id,
       {", ".join(f"string_agg({f}, ' ' {_CLICK_ORDER_BY}) AS sequence_text_user_id_{f}" for f in SEQUENCE_FIELDS)}
FROM roster LEFT JOIN clicks USING (user_id) GROUP BY user_id
"""

OOF_TARGET_TABLE = (
    f"WITH {_BASE_CTES}, {_audience_share_ctes(_DISTINCT_VISITS)} SELECT * FROM shares"
)

_FOLD_SEQUENCE_COLUMNS = ", ".join(
    f"string_agg({field}::HUGEINT * 10 + fold, ' ' {_CLICK_ORDER_BY}) AS sequence_text_user_id_{field}_fold"
    for field in ENCODED_FIELDS
)
OOF_TOKEN_SEQUENCES = f"""
WITH {_BASE_CTES} SELECT user_id, fold, {_FOLD_SEQUENCE_COLUMNS} FROM roster LEFT JOIN clicks USING (user_id) GROUP BY user_id, fold
"""

_SCALED_COLUMNS = ", ".join(
    f"if(min({c}) OVER f = max({c}) OVER f, 0, round(({c} - avg({c}) OVER f) / stddev_pop({c}) OVER f, 4)) AS {c}"
    for c in INDICATORS
)
OOF_TOKEN_VECTORS = f"""
WITH {_BASE_CTES}, {_audience_share_ctes("clicks")},
raw AS (SELECT field, (value::HUGEINT * 10 + fold)::VARCHAR AS token,
               {", ".join(f"coalesce({name}, -1) AS {name}" for name in INDICATORS)}
        FROM (SELECT DISTINCT field, value, fold FROM tokens) LEFT JOIN shares USING (field, value, fold))
SELECT field, token, {_SCALED_COLUMNS} FROM raw WINDOW f AS (PARTITION BY field)
"""

PADDED_AUDIENCE_INPUTS = f"""
WITH vectors AS ({OOF_TOKEN_VECTORS}), {_BASE_CTES},
kept AS (SELECT *, (row_number() OVER (PARTITION BY user_id {_CLICK_ORDER_BY}) - 1)::INT AS position,
                least(count(*) OVER (PARTITION BY user_id), 128)::INT AS length
         FROM clicks JOIN roster USING (user_id) QUALIFY position < 128)
SELECT user_id, position, kept.field, length, {", ".join(INDICATORS)},
       time::DOUBLE AS time, click_times::DOUBLE AS click_times
FROM ({_unpivot_sql("kept", "user_id, position, length, fold, time, click_times", ENCODED_FIELDS)}) kept
JOIN vectors ON vectors.field = kept.field AND token = (value::HUGEINT * 10 + fold)::VARCHAR
"""

TOKEN_VOCABULARY = f"""
WITH clicks AS ({CLEAN_CLICKS})
SELECT field, value::VARCHAR AS token, row_number() OVER (ORDER BY field, value) + 1 AS token_id,
       count(*) AS occurrences, count(*) OVER (PARTITION BY field) AS field_size
FROM ({_unpivot_sql("clicks", "user_id", SEQUENCE_FIELDS)}) GROUP BY field, value
"""

_PADDED_IDS = ", ".join(
    f"rtrim(concat(string_agg(coalesce(vocab_id, 1) || ' ', '' ORDER BY place) FILTER (field = '{field}'),"
    f" repeat('0 ', 128 - count(DISTINCT place)))) AS ids_{field}"
    for field in SEQUENCE_FIELDS
)
PADDED_MODEL_INPUTS = f"""
WITH {_BASE_CTES}, {_FIRST_CLICKS_CTES}
SELECT user_id, count(DISTINCT place)::INT AS length,
       rtrim(repeat('1 ', count(DISTINCT place)) || repeat('0 ', 128 - count(DISTINCT place))) AS mask, {_PADDED_IDS}
FROM roster LEFT JOIN looked_up USING (user_id) GROUP BY user_id
"""

POOLED_SEQUENCE_VECTORS = f"""
WITH {_BASE_CTES}, {_FIRST_CLICKS_CTES}
SELECT user_id, field, count(*)::INT AS length,
       {", ".join(f"avg(coalesce(vector[{i + 1}]::DOUBLE, 0)) AS mean_{i}" for i in range(16))},
       {", ".join(f"max(coalesce(vector[{i + 1}]::DOUBLE, 0)) AS max_{i}" for i in range(16))}
FROM looked_up GROUP BY user_id, field
"""

EMBEDDING_TEXT_EXCHANGE = f"""
SELECT field, token, count(*) OVER (PARTITION BY field) AS header_count, 16 AS header_dim,
       {", ".join(f"vector[{index + 1}] AS v{index}" for index in range(16))}
FROM token_vectors
"""
