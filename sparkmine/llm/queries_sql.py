"""DuckDB SQL reference implementations of the archive, decontamination and line deduplication queries."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), owned AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS owner
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN owner IS NULL OR owner = page_id THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN owner IS DISTINCT FROM page_id THEN owner END AS refers_to
FROM owned
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_HITS = f"""
WITH corpus AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[start : start + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM items WHERE len(words) > 0)
), corpus_words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM corpus),
stretches AS (
    SELECT row_no, start,
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM corpus_words
), hits AS (
    SELECT row_no, item_id, unnest(range(start, start + len(phrase))) AS word
    FROM stretches JOIN windows ON ahead[1] = phrase[1] AND ahead[1 : len(phrase)] = phrase
), found AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM corpus LEFT JOIN found USING (row_no)
"""

DOCUMENTS_WITHOUT_COMMON_LINES = r"""
WITH corpus AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM corpus)
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key
    HAVING count(DISTINCT [doc_id]) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
