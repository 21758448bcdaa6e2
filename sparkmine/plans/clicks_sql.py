"""DuckDB reference queries for the ``clicks`` module."""

from sparkmine.sources.predictions import TARGETS

CLASSES = [
    (target, label)
    for target, num_classes in TARGETS.items()
    for label in range(num_classes)
]

CLEAN_CLICKS = """
SELECT clicks.*, coalesce(ad_id, -1) AS ad_id,
       CASE WHEN regexp_full_match(product_id, '[0-9]{1,18}') THEN product_id::BIGINT ELSE -1 END AS product_id,
       coalesce(product_category, -1) AS product_category, coalesce(advertiser_id, -1) AS advertiser_id,
       CASE WHEN regexp_full_match(industry, '[0-9]{1,18}') THEN industry::BIGINT ELSE -1 END AS industry
FROM (SELECT DISTINCT user_id, coalesce(time, -1) AS time, coalesce(creative_id, -1) AS creative_id,
                      coalesce(click_times, -1) AS click_times FROM click_log) clicks
LEFT JOIN (SELECT DISTINCT * FROM ad_catalog) USING (creative_id)
"""

USER_ROSTER = """
SELECT user_id, true AS labelled, labels.age - 1 AS age, labels.gender - 1 AS gender,
       (labels.age - 1) * 2 + labels.gender - 1 AS joint_label,
       ((row_number() OVER (ORDER BY user_id) - 1) % 5)::INT AS fold
FROM user_labels labels
UNION ALL
SELECT DISTINCT user_id, false, -1, -1, NULL, 5 FROM click_log
WHERE subset = 'test' AND user_id NOT IN (SELECT user_id FROM user_labels)
"""

FIRST_CLICK_PER_CREATIVE = f"""
SELECT user_id, creative_id, time, click_times FROM ({CLEAN_CLICKS})
QUALIFY row_number() OVER (PARTITION BY user_id, creative_id ORDER BY time, click_times) = 1
"""

CLICK_GROUP_STATS = """
SELECT creative_id, time, count(*) AS creative_id_time__size,
       count(click_times) AS creative_id_time_click_times_count,
       avg(click_times) AS creative_id_time_click_times_mean,
       count(DISTINCT click_times) AS creative_id_time_click_times_unique,
       max(click_times) AS creative_id_time_click_times_max,
       min(click_times) AS creative_id_time_click_times_min,
       coalesce(sum(click_times), 0)::BIGINT AS creative_id_time_click_times_sum,
       stddev_samp(click_times) AS creative_id_time_click_times_std,
       median(click_times)::DOUBLE AS creative_id_time_click_times_median
FROM (SELECT DISTINCT user_id, time, creative_id, click_times FROM click_log)
WHERE creative_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""

CLICK_INPUT_AUDIT = """
WITH ads AS (SELECT DISTINCT * FROM ad_catalog), testers AS (SELECT user_id FROM click_log WHERE subset = 'test')
SELECT 'repeated_click' AS rule, count(*) AS checked,
       count(*) - count(DISTINCT (user_id, time, creative_id, click_times)) AS failed FROM click_log
UNION ALL SELECT 'missing_value', count(*),
       count(*) FILTER (time IS NULL OR creative_id IS NULL OR click_times IS NULL) FROM click_log
UNION ALL SELECT 'unknown_creative', count(*),
       count(creative_id) FILTER (creative_id NOT IN (SELECT creative_id FROM ads)) FROM click_log
UNION ALL SELECT 'missing_product', count(*),
       count(*) - count(*) FILTER (regexp_full_match(product_id, '[0-9]{1,18}')) FROM ads
UNION ALL SELECT 'missing_industry', count(*),
       count(*) - count(*) FILTER (regexp_full_match(industry, '[0-9]{1,18}')) FROM ads
UNION ALL SELECT 'user_off_roster', count(*),
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_labels UNION SELECT user_id FROM testers))
       FROM (SELECT DISTINCT user_id FROM click_log)
UNION ALL SELECT 'labelled_in_test', count(*),
       count(*) FILTER (user_id IN (SELECT user_id FROM testers)) FROM user_labels
UNION ALL SELECT 'labelled_without_clicks', count(*),
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM click_log)) FROM user_labels
"""
