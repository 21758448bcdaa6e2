"""Array and text column expressions whose cost stays linear in document length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element of any array that ``func`` iterates over.
    """
    return transform(array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_adjacent_spans(spans: Column) -> Column:
    """Sort an array of non-overlapping spans and merge adjacent ones."""

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda x, i: ~x["start"].eqNullSafe(get(sorted_spans, i - 1)["end"]),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda x, i: ~x["end"].eqNullSafe(get(sorted_spans, i + 1)["start"]),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return bind_once(sort_array(spans), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but equivalent only for all-ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
