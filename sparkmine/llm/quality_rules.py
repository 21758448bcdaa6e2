"""Reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, sqrt

from sparkmine.llm.documents import store, texts
from sparkmine.llm.robust_covariance import RobustCovariance
from sparkmine.llm.text_statistics import compute_text_statistics
from sparkmine.operators.joins import lookup_join

_PEER_GROUP_COLUMNS = ("lang", "source")
# Smoothing term: rates below about one per 100 words are all treated as low, so a zero count does not encode length.
_LOW_RATE = 0.01


def _log_rate_sql(count_col: str, hash_shift: int) -> str:
    """Return a SQL expression for the log of a per-word rate.

    Sixteen bits of the text hash add deterministic jitter in [0, 1) to the count. Without it, most texts from a
    source could have exactly the same value, and any other text would be infinitely far from them.
    """
    return f"ln(({count_col} + (shiftright(text_hash, {hash_shift}) & 65535) / 65536) / n_words + {_LOW_RATE}D)"


# Use only statistics that also vary among normal texts. A count that is almost always zero, such as duplicate lines,
# has no robust spread. Repetition is captured by lexical diversity instead, and symbols by the non-letter rate.
FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words)",
    "ln(n_distinct_words + 1) / ln(n_words + 1)",
    _log_rate_sql("n_non_letters", 0),
    _log_rate_sql("n_capitals", 16),
    _log_rate_sql("n_lines", 32),
)


def classify_by_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_false_rejections: float = 0.04,
    support: float = 0.75,
    prior_texts: float = 50,
) -> DataFrame:
    """Classify each row of ``documents``, which must also have ``lang`` and ``source`` columns.

    A row is ``base_failed`` if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in repeated windows. For all other rows, ``distance`` is the Mahalanobis distance of ``FEATURE_EXPRESSIONS``
    from the minimum covariance determinant estimate for their language and source. That estimate is shrunk toward
    the language-level estimate with a prior weight of ``prior_texts`` texts, and the language-level estimate is
    shrunk toward the global one in the same way.

    Text statistics have much heavier tails than a normal distribution, so the distance threshold for ``kept`` comes
    from Chebyshev's inequality: for any distribution with the estimated mean and covariance, the fraction of texts
    beyond the threshold is at most ``max_false_rejections``.

    Returns ``doc_id``, ``text_hash``, ``lang``, ``source``, the counts from ``compute_text_statistics``,
    ``base_failed``, ``distance`` and ``kept``.

    A null language or source is treated as a regular group value. Null and empty texts fail the base rules, and
    texts are never truncated. Texts are deduplicated before fitting, so heavily duplicated junk cannot bias an
    estimate. Extra columns are ignored, and empty input gives an empty result.
    """
    estimator = RobustCovariance(
        len(FEATURE_EXPRESSIONS), len(_PEER_GROUP_COLUMNS), support, prior_texts
    )
    stats_df = store(
        compute_text_statistics(
            texts(
                documents,
                *(documents[name].cast("string") for name in _PEER_GROUP_COLUMNS),
            )
        )
    )
    base_failed_sql = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    features_df = stats_df.withColumns(
        {"base_failed": expr(base_failed_sql), "group": array(*_PEER_GROUP_COLUMNS)}
    )
    features_df = features_df.withColumn(
        "features",
        expr(f"IF(base_failed, NULL, array({', '.join(FEATURE_EXPRESSIONS)}))"),
    )

    estimates_df = estimator.fit(
        features_df.filter("NOT base_failed").select("group", "features", "text_hash")
    )
    scored_df = lookup_join(features_df, estimates_df, "group").withColumn(
        "distance", sqrt(estimator.squared_distance())
    )
    is_kept = ~col("base_failed") & (
        col("distance") <= math.sqrt(len(FEATURE_EXPRESSIONS) / max_false_rejections)
    )
    return scored_df.select(
        *stats_df.columns, "base_failed", "distance", is_kept.alias("kept")
    )
