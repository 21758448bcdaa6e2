"""DuckDB reference queries for scoring with the stored models in ``classifiers``."""


def _dense_layer_sql(
    layer_name: str, input_col: str, input_dim: int, output_dim: int, bias: bool = True
) -> str:
    output_exprs = (
        f"list_dot_product(t['{layer_name}.w'][{k * input_dim + 1} : {(k + 1) * input_dim}], {input_col})"
        + (f" + t['{layer_name}.b'][{k + 1}]" if bias else "")
        for k in range(output_dim)
    )
    return f"[{', '.join(output_exprs)}]"


STORED_MODEL_SCORING = f"""
WITH tensors AS (SELECT map(list(tensor), list(weights::DOUBLE[])) AS t FROM model_weights
                 WHERE tensor LIKE 'softmax.%' OR tensor LIKE 'relu_net.%'),
usable AS MATERIALIZED (SELECT specimen_id, [m0, m1, m2, m3] AS m FROM specimens
                        WHERE isfinite(m0) AND isfinite(m1) AND isfinite(m2) AND isfinite(m3)),
hidden AS (SELECT *, [greatest(unit, 0) FOR unit IN {_dense_layer_sql("relu_net.fc1", "m", 4, 10)}] AS h FROM usable, tensors),
scores AS (SELECT 'softmax' AS model, specimen_id, {_dense_layer_sql("softmax.fc1", "m", 4, 3, bias=False)} AS s FROM hidden
           UNION ALL SELECT 'relu_net', specimen_id, {_dense_layer_sql("relu_net.fc2", "h", 10, 3)} FROM hidden),
powers AS (SELECT *, [exp(score - list_max(s)) FOR score IN s] AS e FROM scores)
SELECT model, specimen_id, e[1] / list_sum(e) AS p0, e[2] / list_sum(e) AS p1, e[3] / list_sum(e) AS p2,
       list_position(s, list_max(s)) - 1 AS predicted
FROM (SELECT unnest(['softmax', 'relu_net']) AS model, specimen_id FROM specimens)
LEFT JOIN powers USING (model, specimen_id)
"""
