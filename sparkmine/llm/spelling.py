"""Group the spelling variants in a corpus under their canonical forms.

Word pairs at edit distance 1 are found with the pivotal prefix filter (Deng, Li and Feng, 2014). A word's *prefix*
is its three rarest bigrams, and its *pivots* are two of these that do not overlap. A single edit leaves at least one
pivot intact. In a matching pair, the word whose prefix ends at the rarer bigram has an intact pivot in the other's prefix.

The position filter is tight. An edit falls after the first pivot or before the second, so either the first pivot keeps
its offset from the start and the text before it, or the second keeps its offset from the end and the text after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from sparkmine.functions.arrays import to_arrow, to_numpy
from sparkmine.llm.documents import store, texts, sanitize_text
from sparkmine.llm.expressions import ascii_lower
from sparkmine.operators.joins import TILE_ROWS, lookup_join, tiled_join
from sparkmine.operators.ordering import top_n_per_key
from sparkmine.operators.pairs import add_column_suffix
from sparkmine.runtime import release

QGRAM_LENGTH = 2
NUM_PIVOTS = 2
# An edit changes at most QGRAM_LENGTH q-grams, and any QGRAM_LENGTH + 1 q-grams include two disjoint ones.
NUM_PREFIX_GRAMS = QGRAM_LENGTH + 1
MIN_WORD_LENGTH = NUM_PREFIX_GRAMS + QGRAM_LENGTH - 1


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` of A-Z, a-z and U+00C0 to U+00FF.

    Only A-Z is lowercased. Null and empty texts produce no words, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all("text", lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), 0)
    exploded = texts(documents).select("doc_id", explode(matches).alias("run"))
    return exploded.select("doc_id", ascii_lower(col("run")).alias("word"))


def choose_pivots(
    starts: np.ndarray, weights: np.ndarray, num_pivots: int = NUM_PIVOTS
) -> np.ndarray:
    """Return the ascending starts of the ``num_pivots`` disjoint q-grams with minimum total weight in each row.

    Uses dynamic programming: ``cost[row, gram]`` is the minimum weight of a selection ending at that q-gram,
    and each iteration extends the selection by one q-gram.
    """
    precedes = starts[:, :, None] + QGRAM_LENGTH <= starts[:, None, :]
    cost = weights.astype(np.float64)
    predecessors = []
    for _ in range(num_pivots - 1):
        candidate_costs = np.where(precedes, cost[:, :, None], np.inf)
        predecessors.append(candidate_costs.argmin(axis=1))
        cost = candidate_costs.min(axis=1) + weights
    pivot_indices = [cost.argmin(axis=1, keepdims=True)]
    for predecessor in reversed(predecessors):
        pivot_indices.insert(
            0, np.take_along_axis(predecessor, pivot_indices[0], axis=1)
        )
    return np.take_along_axis(starts, np.hstack(pivot_indices), axis=1)


def _choose_pivots_arrow(starts: pa.Array, weights: pa.Array) -> pa.Array:
    return to_arrow(choose_pivots(to_numpy(starts), to_numpy(weights)))


def _with_signatures(vocabulary: DataFrame) -> DataFrame:
    """Add each word's ``prefix`` and ``pivots`` start offsets, and ``last``, the sort key of its last prefix q-gram."""
    words = store(vocabulary.withColumn("word_id", monotonically_increasing_id()))
    overlapping_grams = regexp_extract_all(
        "word", lit(f"(?s)(?=(.{{{QGRAM_LENGTH}}}))."), 1
    )
    grams = words.select(
        "word_id", posexplode(overlapping_grams).alias("start", "gram")
    )
    weighted_grams = lookup_join(
        grams, store(grams.groupBy("gram").agg(count("*").alias("weight"))), "gram"
    )
    rarest = top_n_per_key(
        weighted_grams, ["word_id"], ["weight", "gram", "start"], NUM_PREFIX_GRAMS
    )
    prefixes = rarest.groupBy("word_id").agg(
        expr("sort_array(collect_list(struct(weight, gram, start))) AS grams")
    )
    signatures = words.join(prefixes, "word_id").select(
        *vocabulary.columns,
        col("grams.start").alias("prefix"),
        arrow_udf(_choose_pivots_arrow, "array<int>")(
            "grams.start", "grams.weight"
        ).alias("pivots"),
        element_at("grams", -1).dropFields("start").alias("last"),
    )
    signatures = store(signatures)
    release(words)
    return signatures


def _start_anchored_key(start: Column) -> Column:
    """Build the join key for an edit after the q-gram at ``start``: the q-gram, its offset and the preceding text."""
    return xxhash64(start, left("word", start + QGRAM_LENGTH))


def _end_anchored_key(start: Column) -> Column:
    """Build the join key for an edit before the q-gram at ``start``: its offset from the end and the suffix it begins."""
    return xxhash64(start - F.length("word"), substr("word", start + 1))


def find_single_edit_pairs(
    vocabulary: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs of words at Levenshtein distance 1, measured in code points, in both directions.

    Each ``word`` must be unique, have at least four code points and have a count ``n``. The result has
    ``word``, ``n``, ``near`` and ``near_n``. Skewed join keys are split into tiles of ``tile_rows``.
    """
    signatures = _with_signatures(vocabulary.select("word", "n"))
    length = F.length("word")

    def explode_join_keys(keys: Column, lengths: Column, suffix: str) -> DataFrame:
        keyed = signatures.select(
            "word",
            "n",
            "last",
            explode(keys).alias("key"),
            explode(lengths).alias("length"),
        )
        return add_column_suffix(keyed, suffix, ["key", "length"])

    pivots = explode_join_keys(
        array(
            _start_anchored_key(col("pivots")[0]), _end_anchored_key(col("pivots")[1])
        ),
        array(length),
        "a",
    )
    probe_keys = concat(
        transform("prefix", _start_anchored_key), transform("prefix", _end_anchored_key)
    )
    candidates = tiled_join(
        pivots,
        explode_join_keys(probe_keys, sequence(length - 1, length + 1), "b"),
        ["key", "length"],
        tile_rows,
    )
    # If both prefixes end at the same q-gram, the matching pivot may come from either word.
    verified = candidates.filter(
        "last_a <= last_b AND levenshtein(word_a, word_b, 1) = 1"
    )
    symmetrize_expr = "stack(2, word_a, n_a, word_b, n_b, word_b, n_b, word_a, n_a) AS (word, n, near, near_n)"
    pairs = store(verified.selectExpr(symmetrize_expr).distinct())
    release(signatures)
    return pairs


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return each ``word`` and the ``root`` of its chain of forms. Pointer jumping doubles the hops on each pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_roots = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS further"), "root"
        )
        next_roots = store(
            next_roots.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        release(roots)
        roots = next_roots
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each word with at least ``min_length`` code points and ``min_count`` occurrences to its canonical form.

    Returns ``word``; ``form``, the most frequent word at edit distance 1 if it is at least ``min_ratio`` times as
    frequent, otherwise null; ``root``, the end of its chain of forms, or the word itself if it has no form; the word's
    count ``n``; ``n_near``, the number of words at edit distance 1; and the form's count ``form_n``.

    Frequency ties are broken by code point order. Null and empty words are dropped as too short, duplicate
    rows all count, and there is no maximum word length. Columns other than ``word`` are ignored regardless of
    their names, and empty input gives an empty result.
    """
    if min_length < MIN_WORD_LENGTH or min_ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and min_ratio above 1 so that chains end"
        )
    counts = occurrences.groupBy(sanitize_text(occurrences["word"]).alias("word")).agg(
        count("*").alias("n")
    )
    # Tie the length check to the aggregate to prevent predicate pushdown, which would compute every word twice.
    vocabulary = store(
        counts.filter(when(col("n") >= min_count, F.length("word")) >= min_length)
    )
    pairs = find_single_edit_pairs(vocabulary, tile_rows)
    best_neighbor = expr("min(struct(-near_n AS rank, near, near_n)) AS best")
    neighbor_stats = vocabulary.join(
        pairs.groupBy("word").agg(count("*").alias("n_near"), best_neighbor),
        "word",
        "left",
    )
    canonical = when(col("best.near_n") >= min_ratio * col("n"), col("best"))
    forms = store(
        neighbor_stats.withColumns(
            {"form": canonical["near"], "form_n": canonical["near_n"]}
        ).drop("best")
    )
    release(vocabulary, pairs)
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )
