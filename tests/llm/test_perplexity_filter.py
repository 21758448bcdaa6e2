import math
from collections import Counter

import pytest

from sparkmine.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel, discounts
from sparkmine.llm.perplexity_filter import (
    QuantileRange,
    tune_quantile_range,
    classify_by_perplexity,
    with_language_thresholds,
)
from sparkmine.llm.queries import load_table, perplexity_quality
from tests.llm.corpus import DOCUMENT_SCHEMA, extract_ngrams, make_edge_case_documents
from tests.support import assert_rows_equal, collect_sorted_rows

SCORE_COLUMNS = "doc_id", "n_tokens", "log10_probability"


def adjusted_counts(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    return counts


def build_reference_model(counts, discounts_by_order):
    """Return a function that computes Kneser-Ney probabilities from the recursive definition."""
    context_totals = Counter()
    discount_mass = Counter()
    for n, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            discount_mass[ngram[:-1]] += discounts_by_order[n][min(count, 3)]

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        count = counts[len(ngram)][ngram]
        context = ngram[:-1]
        lower_order_prob = probability(ngram[1:])
        if not context_totals[context]:
            return lower_order_prob
        return (
            count
            - discounts_by_order[len(ngram)][min(count, 3)]
            + discount_mass[context] * lower_order_prob
        ) / context_totals[context]

    return probability


def reference_scores(rows, training_texts, order):
    """Yield each row's leave-one-out score, excluding its own text from the training counts."""
    counts = adjusted_counts(training_texts, order)
    discounts_by_order = {
        n: (0, *discounts(Counter(ngram_counts.values())))
        for n, ngram_counts in counts.items()
    }
    full_model = build_reference_model(counts, discounts_by_order)
    assert sum(
        full_model((*["a"] * (order - 1), *unigram))
        for unigram in [*counts[1], ["unknown"]]
    ) == pytest.approx(1)
    for doc_id, text, *_ in rows:
        model = (
            build_reference_model(
                adjusted_counts(training_texts - {text}, order), discounts_by_order
            )
            if text in training_texts
            else full_model
        )
        yield doc_id, len(extract_ngrams(text, order)), sum(
            map(math.log10, map(model, extract_ngrams(text, order)))
        )


def test_scores_match_reference_regardless_of_sharding(cluttered):
    rows = make_edge_case_documents()
    model = KneserNeyModel.train(cluttered(rows[1::2]))
    scores_df = model.score(cluttered(rows)).select(*SCORE_COLUMNS)
    assert_rows_equal(
        scores_df, reference_scores(rows, {text for _, text, *_ in rows[1::2]}, 3)
    )
    small_shard_scores_df = model.score(
        cluttered(rows), block_bytes=3000, shard_ngrams=900, tokens_per_task=3000
    )
    assert collect_sorted_rows(
        small_shard_scores_df, *SCORE_COLUMNS
    ) == collect_sorted_rows(scores_df)


def test_classifies_edge_case_rows_using_leave_one_out_scores(frame, cluttered):
    rows = make_edge_case_documents()
    trusted_ids = [7, 7, 8, 13, 20, 40, 41, 999, None]
    classified_df = classify_by_perplexity(
        cluttered(rows), frame("doc_id bigint", zip(trusted_ids)), order=2
    )
    training_texts = {
        text
        for doc_id, text, *_ in rows
        if doc_id is not None and doc_id in trusted_ids
    }
    assert_rows_equal(
        classified_df.select(*SCORE_COLUMNS), reference_scores(rows, training_texts, 2)
    )
    assert classified_df.where(
        "kept IS DISTINCT FROM (perplexity BETWEEN min_perplexity AND max_perplexity)"
    ).isEmpty()


def test_trains_on_every_trusted_document(spark):
    # Each w-prefixed word occurs in two texts. Omitting one from training would make it out-of-vocabulary in the other.
    documents_df = spark.range(4400).selectExpr(
        "id AS doc_id", "concat('w', id div 2, ' ', id % 2) AS text", "'en' lang"
    )
    scores = (
        classify_by_perplexity(documents_df, documents_df, order=2)
        .toPandas()
        .log10_probability
    )
    assert len(scores) == 4400 and scores.max() == pytest.approx(scores.min())


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 5}) == discounts({1: 10, 2: 1, 3: 50, 4: 1}) == FALLBACK_DISCOUNTS
    )


def test_thresholds_are_per_language_and_keep_ties(frame):
    perplexities = {
        "en": [1, 2, 3, 4],
        "de": [100, 200, 300, 400],
        None: [5, 5, 5, 5],
        "fr": [9999],
    }
    rows = [
        (lang, float(value))
        for lang, values in perplexities.items()
        for value in values
    ]
    classified_df = with_language_thresholds(
        frame("lang string, perplexity double", rows), QuantileRange(0.25, 0.75)
    )
    assert classified_df.count() == len(rows)
    assert collect_sorted_rows(
        classified_df.where("NOT kept"), "lang", "perplexity"
    ) == [("de", 100), ("de", 400), ("en", 1), ("en", 4)]


def test_tuning_selects_widest_quantile_range_excluding_low_quality_documents(spark):
    scores_df = spark.range(1, 9).selectExpr(
        "id AS doc_id", "'en' AS lang", "double(id) AS perplexity"
    )
    trusted_df = scores_df.where("doc_id IN (3, 5)")
    low_quality_df = scores_df.where("doc_id IN (1, 7, 8)")
    assert tune_quantile_range(scores_df, trusted_df, low_quality_df) == (0.125, 0.87)
    assert tune_quantile_range(scores_df, trusted_df, low_quality_df.limit(0)) is None


def test_held_out_predictions_mostly_match_labels(spark, sample_folder):
    labels_df, documents_df = (
        load_table(spark, sample_folder, name) for name in ("labels", "documents")
    )
    training_labels_df = labels_df.where("doc_id % 2 = 0")
    trusted_df = training_labels_df.where("quality = 1")
    low_quality_df = training_labels_df.where("quality = 0")
    classified_df = classify_by_perplexity(
        documents_df, trusted_df, low_quality_df, max_training_documents=150
    )
    keep_rates = (
        classified_df.join(labels_df.subtract(training_labels_df), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.6


def test_trusted_and_unlabelled_documents_have_similar_perplexity(spark, sample_folder):
    labels_df = load_table(spark, sample_folder, "labels")
    scores = (
        perplexity_quality(spark, sample_folder)
        .join(labels_df, "doc_id", "left")
        .where("lang = 'en'")
        .toPandas()
    )
    trusted = scores.perplexity[scores.quality == 1]
    unlabelled = scores.perplexity[scores.quality.isna()]
    assert trusted.median() == pytest.approx(unlabelled.median(), rel=0.25)


def test_handles_empty_input_and_keeps_all_rows_without_trusted_documents(frame):
    ids_df = frame("doc_id bigint", [(None,), (1,), (1,)])
    classified_df = classify_by_perplexity(
        frame(DOCUMENT_SCHEMA, []), ids_df, ids_df, order=2
    )
    assert classified_df.isEmpty() and "kept" in classified_df.columns
    no_trusted_df = classify_by_perplexity(
        frame(DOCUMENT_SCHEMA, [(2, "some words", "en", "web")]), ids_df, order=2
    )
    assert collect_sorted_rows(no_trusted_df, "perplexity", "kept") == [(1, True)]
