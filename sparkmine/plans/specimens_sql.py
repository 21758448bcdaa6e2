"""DuckDB reference queries for the ``specimens`` module, using exact brute-force pairwise comparison."""

_PAIRS_CTES = """
WITH vectors AS (SELECT site_id, specimen_id, [m0, m1, m2, m3] AS m FROM specimens
                 WHERE isfinite(m0) AND isfinite(m1) AND isfinite(m2) AND isfinite(m3)),
pairs AS (SELECT site_id, a.specimen_id AS id_a, b.specimen_id AS id_b, a.m AS u, b.m AS v,
                 [abs(a.m[i] - b.m[i]) FOR i IN range(1, 5)] AS gaps
          FROM vectors a JOIN vectors b USING (site_id) WHERE a.specimen_id < b.specimen_id)"""

PAIRWISE_DISTANCES = f"""{_PAIRS_CTES}
SELECT site_id, id_a, id_b, list_distance(u, v) AS euclidean, list_sum(gaps) AS cityblock,
       1 - list_dot_product(u, v) / nullif(sqrt(list_dot_product(u, u) * list_dot_product(v, v)), 0) AS cosine,
       {" + ".join(f"gaps[{i}] / nullif(abs(u[{i}] + v[{i}]), 0)" for i in range(1, 5))} AS canberra,
       CASE WHEN list_min(u) < list_max(u) AND list_min(v) < list_max(v)
            THEN 1 - list_cosine_similarity([m - list_avg(u) FOR m IN u], [m - list_avg(v) FOR m IN v])
       END AS correlation
FROM pairs
"""

CHEBYSHEV_PAIRS = (
    f"{_PAIRS_CTES} SELECT site_id, id_a, id_b, list_max(gaps) AS distance FROM pairs"
)

_POINTS_CTE = "points AS (SELECT specimen_id, x, y FROM specimens WHERE isfinite(x) AND isfinite(y))"

RADIUS_NEIGHBOURS = f"""
WITH {_POINTS_CTE}
SELECT a.specimen_id, b.specimen_id AS neighbour_id, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance
FROM points a JOIN points b ON b.x BETWEEN a.x - 3 AND a.x + 3 WHERE distance <= 2 + 1e-9
"""


def _radius_neighbours_sql(
    id_column: str, vector_sql: str, table: str, radius: float
) -> str:
    return f"""
    WITH usable AS MATERIALIZED (
        SELECT {id_column}, {vector_sql}::DOUBLE[] AS v FROM {table}
        WHERE len(v) > 0 AND len(list_filter(v, lambda value: isfinite(value))) = len(v))
    SELECT a.{id_column}, b.{id_column} AS neighbour_id,
           CASE WHEN len(a.v) = len(b.v) THEN list_distance(a.v, b.v) END AS distance
    FROM usable a, usable b WHERE distance <= {radius} + 1e-9"""


MEASUREMENT_NEIGHBOURS = _radius_neighbours_sql(
    "specimen_id", "[m0, m1, m2, m3]", "specimens", 0.1
)
EMBEDDING_NEIGHBOURS = _radius_neighbours_sql("vec_id", "embedding", "embeddings", 1.1)


def dbscan_ctes(min_points: int, neighbours_sql: str = RADIUS_NEIGHBOURS) -> str:
    """Build a WITH clause whose final CTE, ``labelled``, holds each point's cluster and core-point flag."""
    return f"""
    WITH RECURSIVE {_POINTS_CTE}, near(specimen_id, neighbour_id, distance) AS ({neighbours_sql}),
    cores AS (SELECT specimen_id FROM near GROUP BY ALL HAVING count(*) >= {min_points}),
    links AS (SELECT * FROM near WHERE specimen_id IN (FROM cores) AND neighbour_id IN (FROM cores)),
    reached(specimen_id, origin) AS (
        SELECT specimen_id, specimen_id FROM links GROUP BY specimen_id HAVING specimen_id = min(neighbour_id)
        UNION SELECT neighbour_id, origin FROM reached JOIN links USING (specimen_id)),
    numbered AS (SELECT specimen_id AS neighbour_id, dense_rank() OVER (ORDER BY min(origin)) AS number
                 FROM reached GROUP BY specimen_id),
    labelled AS (SELECT specimen_id, coalesce(min(number), 0) AS cluster, count(*) >= {min_points} AS core
                 FROM near LEFT JOIN numbered USING (neighbour_id) GROUP BY specimen_id)"""


DBSCAN_CLUSTER_SUMMARY = f"""{dbscan_ctes(5)}
SELECT cluster, count(*) AS size, count(*) FILTER (core) AS core_points, min(specimen_id) AS first_id,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM labelled JOIN points USING (specimen_id) GROUP BY cluster
"""

MEASUREMENT_DENSITY_CLUSTERS = f"""
{dbscan_ctes(5, _radius_neighbours_sql("specimen_id", "[m0, m1, m2, m3]", "specimens", 0.25))}
SELECT specimen_id, core, cluster FROM labelled
"""

EMBEDDING_DENSITY_CLUSTERS = f"""{dbscan_ctes(3, EMBEDDING_NEIGHBOURS)}
SELECT specimen_id AS vec_id, core, cluster FROM labelled
"""

NEAREST_CENTROID = """
WITH centres AS (SELECT k::INT AS cluster, weights[64 * k + 1 : 64 * k + 64]::DOUBLE[] AS centre
                 FROM model_weights, range(10) numbers(k) WHERE tensor = 'centroids'),
usable AS MATERIALIZED (SELECT * FROM embeddings
           WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64),
ties AS (SELECT vec_id, cluster, list_distance(embedding::DOUBLE[], centre) AS distance FROM usable, centres
         QUALIFY distance <= min(distance) OVER (PARTITION BY vec_id) + 1e-9)
SELECT vec_id, min(cluster) AS cluster, arg_min(distance, cluster) AS distance
FROM embeddings LEFT JOIN ties USING (vec_id) GROUP BY vec_id
"""
