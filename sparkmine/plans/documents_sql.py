"""DuckDB reference queries for tokenization and TF-IDF in the ``documents`` module."""

# DuckDB lowercases one character at a time, so the Unicode rules for dotted I and final sigma are applied explicitly.
_TEXT_WITHOUT_PUNCTUATION = r"replace(regexp_replace(coalesce(text, ''), '[[:punct:]]', '', 'g'), 'İ', 'i' || chr(775))"
_LOWERCASE_TEXT = rf"lower(regexp_replace({_TEXT_WITHOUT_PUNCTUATION}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
_WORDS = rf"(SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\s\v]+') AS words FROM documents)"

DOCUMENT_TOKENS = f"""
SELECT doc_id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words)::INT AS n_tokens,
       words[1] AS first_token, words[-1] AS last_token
FROM {_WORDS}
"""

DOCUMENT_TFIDF = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS n
                FROM (SELECT doc_id, unnest(words) AS term FROM {_WORDS}) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY term) AS doc_freq,
       n / sum(n) OVER (PARTITION BY doc_id) * ln((SELECT count(DISTINCT doc_id) FROM counts) / doc_freq) AS tfidf
FROM counts
"""
