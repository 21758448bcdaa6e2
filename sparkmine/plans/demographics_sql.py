"""DuckDB reference query for scoring with the saved model in the ``demographics`` module."""

from sparkmine.plans.click_features import SEQUENCE_FIELDS
from sparkmine.plans.click_features_sql import POOLED_SEQUENCE_VECTORS


def _concat_fields_sql(pooling: str) -> str:
    columns_sql = ", ".join(f"{pooling}_{index}" for index in range(16))
    return f"flatten(list([{columns_sql}] ORDER BY list_position({list(SEQUENCE_FIELDS)}, field)))"


DEMOGRAPHIC_SCORING = f"""
WITH inputs AS (SELECT user_id, {_concat_fields_sql("mean")} || {_concat_fields_sql("max")} AS x
                FROM ({POOLED_SEQUENCE_VECTORS}) GROUP BY user_id),
head AS (SELECT class, w.weights[class * 256 + 1 : class * 256 + 256]::DOUBLE[] AS w, b.weights[class + 1]::DOUBLE AS b
         FROM range(20) classes(class), model_weights w, model_weights b
         WHERE w.tensor = 'joint_head.fc1.w' AND b.tensor = 'joint_head.fc1.b'),
scores AS (SELECT user_id, class, list_dot_product(x, w) + b AS score FROM inputs, head),
powers AS (SELECT user_id, class, exp(score - max(score) OVER (PARTITION BY user_id)) AS power FROM scores),
targets AS (
    SELECT user_id, {", ".join(f"sum(power) FILTER (class // 2 = {c}) / sum(power) AS age_{c}" for c in range(10))},
           {", ".join(f"sum(power) FILTER (class % 2 = {c}) / sum(power) AS gender_{c}" for c in range(2))}
    FROM powers GROUP BY user_id)
SELECT * EXCLUDE (ages), list_position(ages, list_max(ages)) AS predicted_age,
       if(gender_1 > gender_0, 2, 1) AS predicted_gender
FROM (SELECT *, [{", ".join(f"age_{c}" for c in range(10))}] AS ages FROM targets)
"""
