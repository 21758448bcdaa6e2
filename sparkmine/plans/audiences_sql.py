"""DuckDB reference queries for the exact results of ``audiences``."""

from sparkmine.plans.clicks_sql import CLEAN_CLICKS

USER_ADVERTISER_COOCCURRENCE = f"""
SELECT *, sum(n) OVER (PARTITION BY user_id)::BIGINT AS row_total,
       sum(n) OVER (PARTITION BY advertiser_id)::BIGINT AS col_total,
       count(*) OVER (PARTITION BY advertiser_id) AS col_users
FROM (SELECT user_id, advertiser_id, count(*) AS n FROM ({CLEAN_CLICKS}) WHERE advertiser_id != -1 GROUP BY ALL)
"""

INDUSTRY_AUDIENCE_OVERLAP = f"""
WITH cells AS (SELECT industry, user_id, count(*) AS n FROM ({CLEAN_CLICKS}) WHERE industry != -1 GROUP BY ALL),
sizes AS (SELECT industry, count(*) AS users FROM cells GROUP BY ALL),
meetings AS (SELECT a.industry AS industry_a, b.industry AS industry_b, count(*) AS s, count(*) FILTER (a.n = b.n) AS e
             FROM cells a JOIN cells b USING (user_id) GROUP BY ALL),
pairs AS (SELECT a.industry AS industry_a, b.industry AS industry_b, a.users AS size_a, b.users AS size_b
          FROM sizes a JOIN sizes b ON a.industry < b.industry)
SELECT industry_a, industry_b, coalesce(s, 0) AS shared_users, shared_users / sqrt(size_a * size_b) AS binary_cosine,
       2 * shared_users / (size_a + size_b) AS dice, shared_users / (size_a + size_b - shared_users) AS jaccard,
       1 - coalesce(e, 0) / (size_a + size_b - shared_users) AS jaccard_distance
FROM pairs LEFT JOIN meetings USING (industry_a, industry_b)
"""

FREQUENT_ITEMSETS = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT user_id, time, creative_id FROM click_log WHERE time IS NOT NULL AND creative_id IS NOT NULL),
grown(user_id, time, items) AS (
    SELECT user_id, time, [creative_id] FROM entries QUALIFY count(*) OVER (PARTITION BY creative_id) >= 3
    UNION ALL
    SELECT user_id, time, items || [creative_id] FROM grown JOIN entries USING (user_id, time)
    WHERE creative_id > items[-1] QUALIFY count(*) OVER (PARTITION BY items, creative_id) >= 3)
SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS size, count(*) AS support FROM grown GROUP BY items
"""

FREQUENT_INTERESTS_BY_GENDER = f"""
WITH RECURSIVE entries AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY gender) AS baskets
    FROM (SELECT DISTINCT gender, user_id, industry FROM ({CLEAN_CLICKS}) JOIN user_labels USING (user_id)
          WHERE industry != -1)),
grown(gender, baskets, user_id, items) AS (
    SELECT gender, baskets, user_id, [industry] FROM entries
    QUALIFY 10 * count(*) OVER (PARTITION BY gender, industry) >= greatest(30, baskets)
    UNION ALL
    SELECT gender, baskets, user_id, items || [industry] FROM grown JOIN entries USING (gender, baskets, user_id)
    WHERE industry > items[-1]
    QUALIFY 10 * count(*) OVER (PARTITION BY gender, items, industry) >= greatest(30, baskets))
SELECT gender, array_to_string(items, ' ') AS itemset, len(items)::INT AS size, count(*) AS support, baskets
FROM grown GROUP BY gender, items, baskets
"""

CREATIVE_ASSOCIATION_RULES = f"""
WITH itemsets AS MATERIALIZED ({FREQUENT_ITEMSETS}),
sides AS (
    SELECT string_split(itemset, ' ') AS items, unnest(string_split(itemset, ' ')) AS consequent, support
    FROM itemsets WHERE size > 1)
SELECT before.itemset AS antecedent, consequent::BIGINT AS consequent, sides.support,
       before.support AS antecedent_support, after.support AS consequent_support,
       sides.support / before.support AS confidence,
       confidence / after.support
           * (SELECT count(DISTINCT (user_id, time)) FROM click_log WHERE time + creative_id IS NOT NULL) AS lift
FROM sides JOIN itemsets before ON before.itemset = array_to_string([i FOR i IN items IF i != consequent], ' ')
JOIN itemsets after ON after.itemset = consequent
WHERE 10 * sides.support >= before.support
"""
