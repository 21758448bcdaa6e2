"""DuckDB reference queries for the model inputs of ``churn``."""

from sparkmine.plans.churn import DENSE

_SETS_BY_PREFIX = {"diff": "('diff', 'all')", "infl": "('all')"}


def fill_non_finite_sql(columns: tuple[str, ...]) -> str:
    """Build a select list that replaces null, NaN and infinite values with 0."""
    return ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, 0) AS {name}" for name in columns
    )


def standardize_sql(columns: tuple[str, ...], over_clause: str) -> str:
    """Build a select list that standardises each column over a window, or returns null outside its feature sets."""
    return ", ".join(
        f"CASE WHEN feature_set IN {_SETS_BY_PREFIX.get(c[:4], ('basic', 'diff', 'all'))} THEN ({c} - avg({c}) {over_clause})"
        f" / if(min({c}) {over_clause} = max({c}) {over_clause}, 1, stddev_pop({c}) {over_clause}) END AS {c}"
        for c in columns
    )


CHURN_CATEGORICAL_INPUTS = f"""
WITH files AS (
    SELECT feature_set, fold, user_id, labels.label, coalesce(first_interval, -1) AS first_gap,
           coalesce(last_interval, -1) AS last_gap, {fill_non_finite_sql(DENSE)}
    FROM churn_features JOIN churn_labels labels USING (user_id))
SELECT feature_set, fold, user_id, label,
       dense_rank() OVER (file ORDER BY first_gap)::INT - 1 AS first_code,
       dense_rank() OVER (file ORDER BY last_gap)::INT - 1 AS last_code,
       count(DISTINCT first_gap) OVER file::INT AS first_size, count(DISTINCT last_gap) OVER file::INT AS last_size,
       {standardize_sql(DENSE, "OVER file")}
FROM files WINDOW file AS (PARTITION BY feature_set, fold)
"""
