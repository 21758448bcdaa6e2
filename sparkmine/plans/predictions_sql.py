"""DuckDB reference queries for the ``predictions`` module."""

PROBABILITIES = f"if(target = 'age', [{', '.join(f'age_{c}' for c in range(10))}], [gender_0, gender_1])"
_ALL_FINITE = "len(list_filter(p, lambda value: isfinite(value))) = len(p)"
TEST_FILE_PATTERN = (
    r"'submission_test_(age|gender)_([0-9])_([0-9]+\.?[0-9]*|\.[0-9]+)\.csv'"
)
_DEV_FILE_PATTERN = r"'submission_dev_(age|gender)_([0-9])\.csv'"


def prediction_rows_sql(pattern: str) -> str:
    """Build a subquery over files matching ``pattern``, adding target, fold, probabilities and predicted class."""
    return f"""(
    SELECT *, regexp_extract(file_name, {pattern}, 1) AS target, regexp_extract(file_name, {pattern}, 2)::INT AS fold,
           {PROBABILITIES} AS p, list_position(p, list_max(p)) AS predicted
    FROM fold_predictions WHERE regexp_full_match(file_name, {pattern}))"""


PREDICTION_SUMMARY = f"""
SELECT file_name, class_no::INT AS class_no, avg(p[class_no]) AS mean_probability,
       count(*) FILTER (predicted = class_no) AS predicted_rows, avg(predicted) AS mean_predicted_class
FROM (SELECT *, generate_subscripts(p, 1) AS class_no FROM {prediction_rows_sql(TEST_FILE_PATTERN)} WHERE {_ALL_FINITE})
GROUP BY file_name, class_no
"""

HELDOUT_ACCURACY_LOG_LOSS = f"""
WITH folds AS (
    SELECT target, fold, count(*) AS n, avg((predicted = truth)::INT) AS accuracy,
           avg(-ln(greatest(p[truth], 1e-15))) AS log_loss
    FROM (SELECT *, if(target = 'age', age, gender) AS truth
          FROM {prediction_rows_sql(_DEV_FILE_PATTERN)} JOIN user_labels USING (user_id) WHERE {_ALL_FINITE})
    GROUP BY ALL)
SELECT own.*, own.accuracy + other.accuracy AS fold_score
FROM folds own LEFT JOIN folds other ON own.fold = other.fold AND own.target != other.target
"""

HELDOUT_AUC_F1 = f"""
WITH scored AS (SELECT fold, gender = 2 AS positive, gender_1 AS score
                FROM {prediction_rows_sql(_DEV_FILE_PATTERN)} JOIN user_labels USING (user_id)
                WHERE target = 'gender' AND isfinite(gender_1)),
pairs AS (SELECT fold, avg((sign(p.score - n.score) + 1) / 2) AS auc
          FROM scored p JOIN scored n USING (fold) WHERE p.positive AND NOT n.positive GROUP BY fold),
counts AS (SELECT fold, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
                  2 * count(*) FILTER (positive AND score > 0.5) AS hits,
                  hits / nullif(hits + count(*) FILTER (positive != (score > 0.5)), 0) AS f1
           FROM scored GROUP BY fold)
SELECT fold, positives, negatives, auc, f1, avg(auc) OVER () AS mean_auc, avg(f1) OVER () AS mean_f1
FROM counts LEFT JOIN pairs USING (fold)
"""
