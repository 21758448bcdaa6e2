"""Detect license notices anywhere in a document, using only built-in Spark functions.

A notice is tiny relative to its document, so whole-document signatures would never collide. Instead, each text is
split into sliding windows of a few shingles, and each template into passages of half a window. MinHash LSH retrieves
the candidate templates for each window. Candidate windows carry their position and words, which are then verified
against the template's shingles by exact match. Full texts are never shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    inline,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sparkmine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    store,
    texts,
    left_join_on_document_key,
)
from sparkmine.llm.expressions import bind_once
from sparkmine.llm.license_templates import (
    EXTENDED_LICENSES,
    EXTENSION_WORDS,
    LICENSE_TEMPLATES,
)

SHINGLE_WORDS = 3
# Above this many template band keys, use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_KEYS = 2_000_000
_HASH_MASK = (1 << 32) - 1


def _tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(SHINGLE_WORDS)]


def _shingle_end_words(words: Column) -> Column:
    """Return the last word of each shingle, giving an array with one element per shingle."""
    return F.slice(words, SHINGLE_WORDS, F.size(words))


def _build_shingle_strings(words: Column) -> Column:
    return transform(
        _shingle_end_words(words),
        lambda _, start: concat_ws(" ", *_shingle_at(words, start)),
    )


def _explode_windows(text_col: str, size: int, stride: int) -> Column:
    """Emit a window of ``size`` shingles every ``stride`` shingles: its ``start``, ``words`` and ``window`` hashes."""

    def build_windows(words: Column, hashes: Column) -> Column:
        def window_at(start: Column) -> Column:
            slices = F.slice(words, start + 1, size + SHINGLE_WORDS - 1), F.slice(
                hashes, start + 1, size
            )
            return struct(
                start.alias("start"),
                slices[0].alias("words"),
                slices[1].alias("window"),
            )

        return transform(
            when(F.size(hashes) > 0, sequence(lit(0), F.size(hashes) - 1, lit(stride))),
            window_at,
        )

    def build_hashed_windows(words: Column) -> Column:
        hashes = transform(
            _shingle_end_words(words),
            lambda _, start: xxhash64(*_shingle_at(words, start)).bitwiseAND(
                _HASH_MASK
            ),
        )
        return bind_once(
            hashes, lambda bound_hashes: build_windows(words, bound_hashes)
        )

    return inline(bind_once(_tokenize_words(text_col), build_hashed_windows))


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings. The number of bands is chosen to keep the false negative rate below ``miss_probability``.

    The bound assumes the worst case: a window and a passage that share a single shingle, as with a three-word
    notice. Longer templates share more, and every shingle falls in two windows, so they are missed far less often.
    """

    window_shingles: int = 8
    rows_per_band: int = 1
    miss_probability: float = 0.001

    @property
    def passage_shingles(self) -> int:
        """The number of shingles per template passage, which is also the stride between a text's windows."""
        return self.window_shingles // 2

    @property
    def bands(self) -> int:
        """The number of bands. Both ends of a match may overlap by one shingle, so each gets half the miss budget."""
        jaccard = 1 / (self.window_shingles + self.passage_shingles - 1)
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(jaccard**self.rows_per_band))
        )

    def keys(self, windows: DataFrame) -> DataFrame:
        """Explode each row into one row per band, replacing ``window`` with a ``band_key``.

        The window array is expanded into columns first, so that the loop over the bands uses Spark's code generation.
        """
        passthrough_cols = windows.drop("window").columns
        rng = random.Random(0)
        hash_cols = [f"hash_{i}" for i in range(self.window_shingles)]
        hash_exprs = [
            f"coalesce(get(window, {i}), window[0], 0) AS {name}"
            for i, name in enumerate(hash_cols)
        ]
        # Multiplying by an odd number permutes the 32-bit hashes.
        band_factors = [
            [f"{rng.getrandbits(31) | 1}L" for _ in range(self.rows_per_band)]
            for _ in range(self.bands)
        ]
        factor_cols = [f"factor_{row}" for row in range(self.rows_per_band)]
        band_structs = ", ".join(f"struct({', '.join(band)})" for band in band_factors)
        minhash_exprs = [
            f"least({', '.join(f'{name} * {factor} & {_HASH_MASK}' for name in hash_cols)})"
            for factor in factor_cols
        ]
        banded = windows.selectExpr(*passthrough_cols, *hash_exprs).select(
            "*", expr(f"inline(array({band_structs}))").alias(*factor_cols)
        )
        return banded.selectExpr(
            *passthrough_cols,
            f"xxhash64({factor_cols[0]}, {', '.join(minhash_exprs)}) AS band_key",
        )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], base_licenses: Mapping
) -> DataFrame:
    """Build one row per ``template`` with its ``wording``, ``license``, base (``extends``) and distinct ``shingles``."""
    column_values = {
        "license": [name for name, _ in templates],
        "wording": [text for _, text in templates],
        "extends": [base_licenses.get(name) for name, _ in templates],
    }
    columns = {
        name: lit(values).cast("array<string>")[col("template")]
        for name, values in column_values.items()
    }
    templates_df = (
        spark.range(len(templates), numPartitions=1)
        .selectExpr("int(id) AS template")
        .withColumns(columns)
    )
    shingled_df = templates_df.withColumn(
        "shingles", bind_once(_tokenize_words("wording"), _build_shingle_strings)
    )
    return shingled_df.withColumns(
        {"length": F.size("shingles"), "shingles": array_distinct("shingles")}
    )


def _find_shared_shingles(
    corpus: DataFrame, templates_df: DataFrame, banding: LshConfig, join_hint: str
) -> DataFrame:
    """Return the ``position`` of each ``shingle`` that a window shares with an LSH candidate ``template``."""
    passages = templates_df.select(
        "template",
        _explode_windows("wording", banding.passage_shingles, banding.passage_shingles),
    )
    windows = corpus.select(
        *DOCUMENT_KEY_COLUMNS,
        _explode_windows("text", banding.window_shingles, banding.passage_shingles),
    )
    collisions = banding.keys(windows).join(
        banding.keys(passages.select("template", "window")).hint(join_hint), "band_key"
    )
    candidates = collisions.drop("band_key").distinct()
    candidate_shingles = candidates.select(
        "*", posexplode(_build_shingle_strings(col("words"))).alias("place", "shingle")
    )
    template_shingles = templates_df.select(
        "template", explode("shingles").alias("shingle")
    ).hint(join_hint)
    shared_shingles = candidate_shingles.join(
        template_shingles, ["template", "shingle"]
    )
    return shared_shingles.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "template", "shingle", "start + place AS position"
    ).distinct()


def _find_template_matches(
    shared_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Return the spans, each starting at ``position``, that contain ``min_containment`` of a template's shingles.

    A span is slightly longer than its template, so that inserted words do not push the end of a match out of range.
    """
    span_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "template")
        .orderBy("scaled")
        .rangeBetween(0, 1)
    )
    # Scale positions so that, for every template, a range of 1 ends between the span's last shingle and the next.
    scaled = shared_shingles.withColumn(
        "scaled",
        col("position") / (floor(col("length") / min_containment + 1e-9) - 0.5),
    )
    containment = F.size(collect_set("shingle").over(span_window)) / col("size")
    spans = scaled.withColumns(
        {"containment": containment, "end": F.max("position").over(span_window)}
    )
    return spans.filter(col("containment") >= min_containment)


def _keep_most_specific_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-ranked match or are followed by the extra clause of an extending license."""
    lookahead_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
        .orderBy("position")
        .rangeBetween(0, EXTENSION_WORDS)
    )
    is_extended = array_contains(
        collect_set("extends").over(lookahead_window), col("license")
    )
    match_struct = expr(
        "struct(containment, size, -template AS earlier, -position AS first, license) AS match"
    )
    candidates = matches.withColumn("extended", is_extended).filter("NOT extended")
    covered_positions = candidates.select(
        *DOCUMENT_KEY_COLUMNS,
        match_struct,
        expr("explode(sequence(position, end)) AS place"),
    )
    best_match = F.max("match").over(Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "place"))
    flagged = covered_positions.withColumn("wins", col("match") == best_match)
    return (
        flagged.groupBy(*DOCUMENT_KEY_COLUMNS, "match")
        .agg(bool_and("wins").alias("wins"))
        .filter("wins")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
    base_licenses: Mapping[str, str] = EXTENDED_LICENSES,
) -> DataFrame:
    """Detect licenses in each row by matching its text against ``(license, wording)`` templates.

    A template matches when one span of the text contains at least ``min_containment`` of its shingles, ignoring case,
    punctuation and line breaks. A template needs at least three words and should be a sentence or two, since
    verification is quadratic in its length. Overlapping matches are resolved by higher containment, then longer
    template, then earlier template. ``base_licenses`` maps a license to the one it extends and takes precedence over.

    Returns ``doc_id``, ``text_hash``, the sorted ``licenses`` found, and the ``license`` and ``containment`` of the
    best match. Rows without a match, including null or empty texts, get empty ``licenses`` and nulls in the other
    two columns. Texts are never truncated, duplicate rows are preserved, and other columns are ignored.
    """
    templates_df = _build_template_table(
        documents.sparkSession, templates, base_licenses
    )
    min_shingles, total_shingles = templates_df.agg(
        F.min("length"), F.sum("length")
    ).first()
    if not min_shingles:
        raise ValueError(
            f"there must be templates, and each needs at least {SHINGLE_WORDS} words"
        )
    passage_count = total_shingles / banding.passage_shingles + len(templates)
    join_hint = (
        "broadcast" if passage_count * banding.bands <= MAX_BROADCAST_KEYS else "merge"
    )

    corpus = texts(documents)
    template_metadata = templates_df.select(
        "template", "license", "extends", "length", F.size("shingles").alias("size")
    ).hint(join_hint)
    shared_shingles = (
        _find_shared_shingles(corpus, templates_df, banding, join_hint)
        .join(template_metadata, "template")
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    agg_exprs = sort_array(collect_set("match.license")).alias("licenses"), F.max(
        "match"
    ).alias("best")
    detections = store(
        _keep_most_specific_matches(
            _find_template_matches(shared_shingles, min_containment)
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*agg_exprs)
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return left_join_on_document_key(corpus.drop("text"), detections).select(
        *DOCUMENT_KEY_COLUMNS, licenses, "best.license", "best.containment"
    )
