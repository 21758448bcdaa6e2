import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from sparkmine.llm.deleted_interpolation import (
    EM_TOLERANCE,
    MAX_EM_STEPS,
    score_with_deleted_interpolation,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    extract_ngrams,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal

ORDER = 3


class ReferenceModel:
    """In-memory reference n-gram model backed by tuple-keyed counters."""

    def __init__(self, texts):
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, ORDER)
            for start in range(ORDER)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def estimates(self, ngram):
        """Yield the relative frequency and interpolation weight key for each order, starting with unigrams."""
        for suffix in (ngram[-n:] for n in range(1, ORDER + 1)):
            context_count = self.contexts[suffix[:-1]]
            yield self.counts[suffix] / max(context_count, 1), (
                len(suffix),
                context_count.bit_length(),
            )


def weighted_components(estimates, weights, uniform_prob):
    """Return the contributions of the uniform distribution and each n-gram order to a token's probability."""
    components = [uniform_prob]
    for frequency, key in estimates:
        components = [component * (1 - weights[key]) for component in components] + [
            weights[key] * frequency
        ]
    return components


def optimize_weights(expected_counts, expected_totals):
    weights = Counter()
    for n, bucket in (
        (n, bucket) for n in range(1, ORDER + 1) for bucket in range(1, 64)
    ):
        prior = weights.get((n, bucket - 1), 0.5)
        weights[n, bucket] = np.clip(
            (expected_counts[n, bucket] + prior) / (expected_totals[n, bucket] + 1),
            1e-6,
            1 - 1e-6,
        )
    return weights


def fit_interpolation_weights(deleted_estimates, uniform_prob):
    weights = optimize_weights(Counter(), Counter())
    best_score = -math.inf
    for _ in range(MAX_EM_STEPS):
        expected_counts = Counter()
        expected_totals = Counter()
        score = 0
        for estimates in deleted_estimates:
            components = weighted_components(estimates, weights, uniform_prob)
            score += math.log10(sum(components)) / len(deleted_estimates)
            for n, (_, key) in enumerate(estimates, 1):
                expected_counts[key] += components[n] / sum(components)
                expected_totals[key] += sum(components[: n + 1]) / sum(components)
        weights = optimize_weights(expected_counts, expected_totals)
        if score - best_score < EM_TOLERANCE:
            break
        best_score = score
    return weights


def test_scores_match_reference_implementation(frame, cluttered):
    training_filter = expr("doc_id % 4 != 2")
    deleted_filter = expr("pmod(xxhash64(doc_id, xxhash64(text)), 3) = 0")
    rows = (
        frame(DOCUMENT_SCHEMA, make_edge_case_documents())
        .select("doc_id", "text", training_filter, deleted_filter)
        .collect()
    )
    model = ReferenceModel([text for _, text, is_training, _ in rows if is_training])
    retained_model = ReferenceModel(
        [
            text
            for _, text, is_training, is_deleted in rows
            if is_training and not is_deleted
        ]
    )
    deleted_ngrams = [
        ngram
        for _, text, is_training, is_deleted in rows
        if is_training and is_deleted
        for ngram in extract_ngrams(text, ORDER)
    ]
    uniform_prob = 1 / (model.vocabulary + 1)
    total_tokens = model.contexts[()]
    weights = fit_interpolation_weights(
        [list(retained_model.estimates(ngram)) for ngram in deleted_ngrams],
        uniform_prob,
    )

    expected = []
    for doc_id, text, is_training, _ in rows:
        counts = [model.counts[unigram] for unigram in extract_ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (model.vocabulary + 1)))
            for count in counts
        )
        score = sum(
            math.log10(
                sum(weighted_components(model.estimates(ngram), weights, uniform_prob))
            )
            for ngram in extract_ngrams(text, ORDER)
        )
        expected.append(
            (
                doc_id,
                not is_training,
                len(counts),
                np.count_nonzero(counts),
                total_tokens,
                base_score,
                score,
            )
        )
    options = {"delete_one_in": 3, "block_bytes": 3000, "shard_tokens": 4000}
    assert_rows_equal(
        score_with_deleted_interpolation(
            cluttered(make_edge_case_documents()), training_filter, **options
        ),
        expected,
        1e-6,
    )


def test_bigram_model_beats_unigram_baseline_on_held_out_text(frame):
    rng = np.random.default_rng(0)
    random_walks = [
        " ".join(f"w{word}" for word in np.cumsum(rng.integers(1, 3, 200)) % 40)
        for _ in range(60)
    ]
    scores = score_with_deleted_interpolation(
        frame(DOCUMENT_SCHEMA, make_documents(random_walks)),
        expr("doc_id >= 10"),
        order=2,
    ).toPandas()
    held_out = scores[scores.held_out].sum()
    assert 10 ** (-held_out.base_score / held_out.n_tokens) == pytest.approx(
        40, rel=0.1
    )
    assert 10 ** (-held_out.score / held_out.n_tokens) == pytest.approx(2.1, rel=0.1)


def test_handles_empty_training_set_and_empty_input(frame):
    scores_df = score_with_deleted_interpolation(
        frame(DOCUMENT_SCHEMA, make_documents(["two words"])), lit(False), order=1
    )
    assert_rows_equal(scores_df, [(0, True, 3, 0, 0, 0.0, 0.0)])
    assert score_with_deleted_interpolation(
        frame(DOCUMENT_SCHEMA, []), lit(True), order=2
    ).isEmpty()
