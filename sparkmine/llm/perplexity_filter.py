"""Filter documents for quality by their perplexity under a language model trained on trusted text.

Gibberish has unusually high perplexity, and text that repeats a few common words has unusually low perplexity. Both
tails of each language's distribution can therefore be trimmed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log10, when, xxhash64

from sparkmine.llm.documents import store
from sparkmine.llm.kneser_ney import KneserNeyModel
from sparkmine.operators.joins import lookup_join, union_all

# Quantiles are exact to the resolution of a log-scale histogram with this many bins per factor of ten in perplexity.
_BINS_PER_DECADE = 1000
# Quantile tuning searches a grid of multiples of 1 / _QUANTILE_STEPS.
_QUANTILE_STEPS = 200


class QuantileRange(NamedTuple):
    """The range of perplexity quantiles to keep within each language."""

    low: float = 0.0
    high: float = 0.92


def _with_histogram_bin(scores: DataFrame) -> DataFrame:
    return scores.withColumn("level", ceil(log10("perplexity") * _BINS_PER_DECADE))


def _compute_cumulative_distribution(scores: DataFrame) -> DataFrame:
    """Return the cumulative fraction of each ``lang``'s rows (``reached``) at or below each bin (``level``)."""
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("level")) / F.sum(
        "count"
    ).over(lang_window)
    return (
        _with_histogram_bin(scores)
        .groupBy("lang", "level")
        .count()
        .select("lang", "level", cumulative_fraction.alias("reached"))
    )


def tune_quantile_range(
    scores: DataFrame, good_ids: DataFrame, bad_ids: DataFrame
) -> QuantileRange | None:
    """Return the widest range that minimizes misclassified labelled rows, or None unless both classes are present."""
    labels = union_all(
        ids.selectExpr("doc_id", f"{label} AS kind")
        for label, ids in enumerate((bad_ids, good_ids))
    )
    labelled = lookup_join(
        _with_histogram_bin(scores).join(labels.distinct(), "doc_id"),
        _compute_cumulative_distribution(scores),
        ["lang", "level"],
    )
    label_counts = np.zeros((2, _QUANTILE_STEPS + 1), np.int64)
    for label, step, count in (
        labelled.groupBy("kind", ceil(col("reached") * _QUANTILE_STEPS))
        .count()
        .collect()
    ):
        label_counts[label, step] = count
    if not label_counts.any(axis=1).all():
        return None
    cumulative_gain = np.cumsum(label_counts[1] - label_counts[0])
    candidate_ranges = zip(*np.triu_indices(len(cumulative_gain), 1))
    low, high = max(
        candidate_ranges,
        key=lambda bounds: (
            cumulative_gain[bounds[1]] - cumulative_gain[bounds[0]],
            bounds[1] - bounds[0],
        ),
    )
    return QuantileRange(int(low) / _QUANTILE_STEPS, int(high) / _QUANTILE_STEPS)


def with_language_thresholds(scores: DataFrame, quantiles: QuantileRange) -> DataFrame:
    """Add per-``lang`` ``min_perplexity`` and ``max_perplexity`` thresholds at the quantiles, and a ``kept`` flag.

    Quantiles come from a histogram of all rows. Rows that tie at a threshold are all kept, as is
    the only row of a language. Rows with a null language form their own group.
    """
    if not 0 <= quantiles.low < quantiles.high <= 1:
        raise ValueError(
            f"quantiles must rise from at least 0 to at most 1, unlike {quantiles}"
        )
    bin_index = col("level")
    cumulative_fraction = col("reached")
    lower_bin = when(cumulative_fraction > quantiles.low, bin_index)
    upper_bin = when(cumulative_fraction >= quantiles.high, bin_index)
    thresholds = (
        _compute_cumulative_distribution(scores)
        .groupBy("lang")
        .agg(F.min(lower_bin).alias("lowest"), F.min(upper_bin).alias("highest"))
    )
    return lookup_join(
        _with_histogram_bin(scores), store(thresholds), "lang"
    ).selectExpr(
        *scores.columns,
        f"pow(10, (lowest - 1) / {_BINS_PER_DECADE}) AS min_perplexity",
        f"pow(10, highest / {_BINS_PER_DECADE}) AS max_perplexity",
        "level BETWEEN lowest AND highest AS kept",
    )


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    junk_ids: DataFrame | None = None,
    quantiles: QuantileRange = QuantileRange(),
    order: int = 3,
    max_training_documents: int | None = None,
) -> DataFrame:
    """Train a Kneser-Ney model on the documents whose ``doc_id`` is in ``trusted_ids``, and classify all rows.

    Training uses the full text of every trusted document, or only of the ``max_training_documents`` with the lowest
    id hashes if set. Training texts are scored leave-one-out. If ``junk_ids`` matches any document, ``quantiles`` is
    replaced by the range that best separates junk from trusted documents. Null and duplicate ids are ignored in both
    lists. To train on another table, use ``KneserNeyModel`` and ``with_language_thresholds`` directly.

    Returns ``doc_id``, ``text_hash``, ``lang``, ``n_tokens``, ``log10_probability``, ``perplexity``, the language's
    thresholds and ``kept``. A null or empty text is a single end token, and texts are never truncated.
    Duplicate rows are preserved and count toward the quantiles, and other columns are ignored. Without trusted
    documents, all perplexities are 1 and all rows are kept. Empty input gives an empty result.
    """
    training_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    if max_training_documents is not None:
        training_ids = training_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_training_documents
        )
    model = KneserNeyModel.train(
        documents.select("doc_id", "text").join(
            store(training_ids), "doc_id", "left_semi"
        ),
        order,
    )
    scores = model.score(documents, documents["lang"].cast("string"))
    model.release()
    if junk_ids is not None:
        quantiles = tune_quantile_range(scores, trusted_ids, junk_ids) or quantiles
    return with_language_thresholds(scores, quantiles)
