import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from sparkmine.llm import robust_covariance
from sparkmine.llm.quality_rules import classify_by_quality
from sparkmine.llm.queries import load_table, quality_outliers
from sparkmine.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    consistency_factor,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def features(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    joined = "".join(words)
    n_words = len(words)
    text_hash = xxhash.xxh64_intdigest(text.encode(), seed=42)
    counts = *(
        len(regex.findall(pattern, joined)) for pattern in (r"[^\p{L}\p{M}]", r"\p{Lu}")
    ), len(lines)
    rates = [
        (count + (text_hash >> 16 * index) % 65536 / 65536) / n_words + 0.01
        for index, count in enumerate(counts)
    ]
    return np.array(
        [
            math.log(len(joined) / n_words),
            math.log(len(set(words)) + 1, n_words + 1),
            *np.log(rates),
        ]
    )


def squared_mahalanobis_distances(points, estimate):
    mean, covariance = estimate
    precision = np.linalg.inv(covariance + robust_covariance.RIDGE * np.eye(len(mean)))
    return np.einsum("ij,jk,ik->i", points - mean, precision, points - mean)


def weighted_mean_and_covariance(points, weights, support_fraction):
    mean = weights @ points / (weights.sum() or 1)
    scatter = (points - mean).T * weights @ (points - mean) / (weights.sum() or 1)
    return mean, scatter * consistency_factor(support_fraction, len(mean))


def initial_robust_estimate(points):
    grid = robust_covariance.QUARTILE_GRID
    q1, median, q3 = (
        np.quantile(np.rint(points * grid), [0.25, 0.5, 0.75], axis=0) / grid
    )
    return median, np.diag(
        (np.maximum(q3 - q1, 1 / grid) / robust_covariance.NORMAL_IQR) ** 2
    )


def run_concentration_steps(points, estimate, prev_log_det=math.inf):
    """Run concentration steps (C-steps) to convergence and return the log determinant and point weights."""
    bins = np.floor(
        np.log(squared_mahalanobis_distances(points, estimate) + 1e-9)
        * robust_covariance.BINS_PER_LOG_UNIT
    )
    n_closer = (bins[:, None] > bins).sum(axis=1)
    n_same_bin = (bins[:, None] == bins).sum(axis=1)
    weights = np.clip((0.75 * len(points) - n_closer) / n_same_bin, 0, 1)
    estimate = weighted_mean_and_covariance(points, weights, 0.75)
    log_det = np.linalg.slogdet(
        estimate[1] + robust_covariance.RIDGE * np.eye(points.shape[1])
    )[1]
    return (
        (log_det, weights)
        if prev_log_det - log_det < 0.02
        else run_concentration_steps(points, estimate, log_det)
    )


def shrink_toward_parent(points, weights, support_fraction, parent):
    (mean, covariance), group_weight = weighted_mean_and_covariance(
        points, weights, support_fraction
    ), weights.sum() / (weights.sum() + 50)
    between_scatter = np.outer(mean - parent[0], mean - parent[0])
    return group_weight * mean + (1 - group_weight) * parent[
        0
    ], group_weight * covariance + (1 - group_weight) * (
        parent[1] + group_weight * between_scatter
    )


def reference_distances(rows, parents=None, depth=0):
    """Return ``(doc_id, distance)`` for ``(doc_id, text, lang, source)`` rows, fitting each group sequentially."""
    points = np.array([features(text) for text in {row[1] for row in rows}])
    raw_parent, parent = parents or [initial_robust_estimate(points)] * 2
    initial_estimates = (
        points.mean(axis=0),
        np.cov(points.T, bias=True),
    ), initial_robust_estimate(points)
    _, support = min(
        (run_concentration_steps(points, estimate) for estimate in initial_estimates),
        key=lambda result: result[0],
    )
    raw = shrink_toward_parent(points, support, 0.75, raw_parent)
    reweighted = shrink_toward_parent(
        points,
        1.0
        * (squared_mahalanobis_distances(points, raw) <= chi_square_quantile(0.975, 5)),
        0.975,
        parent,
    )
    if depth == 2:
        return [
            (
                row[0],
                math.sqrt(
                    squared_mahalanobis_distances(features(row[1])[None], reweighted)[0]
                ),
            )
            for row in rows
        ]
    groups = (
        [row for row in rows if row[2 + depth] == group_key]
        for group_key in {row[2 + depth] for row in rows}
    )
    return [
        pair
        for group in groups
        for pair in reference_distances(group, (raw, reweighted), depth + 1)
    ]


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_folder):
    return quality_outliers(spark, sample_folder).where("NOT base_failed")


def test_counts_are_exact_and_outliers_are_detected_per_source(cluttered):
    def make_table_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    # Synthetic pipe-delimited texts: typical of one source, and heavily duplicated in another.
    table_docs = [
        (1000 + seed, make_table_text(seed), "en", "tables") for seed in range(30)
    ]
    duplicate_docs = make_documents([make_table_text("copied")] * 400, first_id=2000)
    edge_cases = make_documents(
        ["a b c a b c d", "x\n\nx\n \n \nx \nx", "A b c a b c", "b b b b"],
        first_id=3000,
    )
    rows = (
        make_edge_case_documents()
        + table_docs
        + duplicate_docs
        + edge_cases
        + make_documents([generate_text(n, n) for n in range(99, 299)], 4000)
    )
    classified_df = classify_by_quality(cluttered(rows))

    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in rows]
    assert_rows_equal(
        classified_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    kept_ids = {row.doc_id for row in classified_df.where("kept").collect()}
    assert kept_ids >= {
        *range(10, 40),
        *range(1000, 1030),
        -5,
        7,
        8,
        None,
    } and kept_ids.isdisjoint(range(2000, 3004))
    assert classified_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))


def test_distances_and_kept_flags_match_reference(
    spark, sample_folder, sample_verdicts
):
    rows = collect_sorted_rows(
        load_table(spark, sample_folder, "documents"),
        "doc_id",
        "text",
        "lang",
        "source",
    )
    distances = reference_distances(
        [row for row in rows if not reference_quality_metrics(row[1])[-1]]
    )
    expected = [
        (doc_id, distance, distance**2 <= 5 / 0.04) for doc_id, distance in distances
    ]
    assert_rows_equal(
        sample_verdicts.select("doc_id", "distance", "kept"), expected, 1e-6
    )
    assert np.median([distance for _, distance in distances]) ** 2 == pytest.approx(
        chi_square_quantile(0.5, 5), 0.25
    )


def test_drops_low_quality_documents_and_keeps_clean_ones(
    spark, sample_folder, sample_verdicts
):
    labelled_df = sample_verdicts.join(
        load_table(spark, sample_folder, "labels"), "doc_id"
    )
    keep_rate = labelled_df.toPandas().groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05


def test_drops_repetitive_texts_and_multivariate_outliers(frame):
    def make_sentences(seed, capital_interval, period_interval):
        rng = random.Random(seed)
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
            for _ in range(rng.randint(600, 900))
        ]
        words = [
            word.title() if i % capital_interval == 0 else word
            for i, word in enumerate(words)
        ]
        words = [
            word + "." * (i % period_interval == 0) for i, word in enumerate(words)
        ]
        return "".join(word + " \n"[rng.random() < 0.04] for word in words)

    # Synthetic inliers have one period per capital. One outlier has many capitals but few periods; one repeats a line.
    inliers = [
        make_sentences(seed, 4 + seed % 17, 4 + seed % 17) for seed in range(1500)
    ]
    lines = make_sentences("lines", 9, 9).split("\n")
    outliers = [
        make_sentences("odd", 5, 18),
        "\n".join(lines + [max(lines, key=len)] * 4),
    ]
    classified_df = classify_by_quality(
        frame(DOCUMENT_SCHEMA, make_documents(outliers + inliers)), prior_texts=5
    )
    assert collect_sorted_rows(
        classified_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(0, False), (1, False)]


def test_robust_covariance_resists_masking_by_clustered_outliers(frame):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([3, -2], covariance, 1600),
            rng.normal([7, -6], 0.2, (400, 2)),
        ]
    )
    rows = [(["mixed"], point) for point in points.tolist()] + [
        (["alone"], [7.0, -6.0])
    ]
    df = frame("group array<string>, features array<double>", rows)
    estimator = RobustCovariance(2, 1)
    fitted = (
        df.join(estimator.fit(df), "group")
        .withColumn("squared", estimator.squared_distance())
        .toPandas()
    )
    groups = dict(list(fitted.groupby(fitted.group.str[0])))

    mixed = groups["mixed"]
    centred = np.stack(mixed.features) - [3, -2]
    assert (mixed.mean_0.iloc[0], mixed.mean_1.iloc[0]) == pytest.approx(
        (3, -2), abs=0.1
    )
    ratios = mixed.squared / np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
    )
    assert 0.8 < ratios.median() < 1.1
    assert (mixed.squared > chi_square_quantile(0.999, 2)).sum() == pytest.approx(
        400, abs=3
    )
    assert (
        groups["alone"].squared.iloc[0] > 100
    ), "a group of one point is held against its parent"


def test_handles_empty_input_and_keeps_single_document(frame):
    assert classify_by_quality(frame(DOCUMENT_SCHEMA, [])).isEmpty()
    single_doc_df = classify_by_quality(
        frame(DOCUMENT_SCHEMA, make_documents([generate_text(60, 0)]))
    )
    assert collect_sorted_rows(single_doc_df, "kept") == [(True,)]
